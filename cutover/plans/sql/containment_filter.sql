WITH p AS (
  SELECT id, list_filter(list_transform(string_split(industries, ','), lambda x: trim(x)), lambda x: x <> '') AS industries
  FROM chief_profiles
)
SELECT id, industries FROM p WHERE list_has_all(industries, ['fintech', 'seguros'])
