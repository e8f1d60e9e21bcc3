SELECT pipedrive_id AS id, id AS deal_row_id, title, status, stage_name, org_name, person_name,
  CAST(COALESCE(CASE WHEN json_type(notes) = 'ARRAY' THEN json_array_length(notes) END, 0) AS INTEGER) AS notes_count,
  CAST(COALESCE(CASE WHEN json_type(files) = 'ARRAY' THEN json_array_length(files) END, 0) AS INTEGER) AS files_count
FROM crm_deals
