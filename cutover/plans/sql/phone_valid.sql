SELECT pipedrive_id AS id, person_phone,
  COALESCE(length(regexp_replace(regexp_replace(person_phone, '^\+?55', ''), '[^0-9]', '', 'g')) IN (10, 11), false) AS phone_valid
FROM crm_deals
