SELECT pipedrive_id AS id, person_email,
  CASE WHEN person_email IS NULL OR person_email = '' THEN 'none'
       WHEN regexp_matches(lower(person_email), '@(gmail|googlemail|hotmail|yahoo|outlook|live|icloud|msn|aol|protonmail|uol|bol|terra|ig|r7|globo|zipmail|oi\.com|superig|ibest)\.') THEN 'personal'
       ELSE 'corporate' END AS email_type
FROM crm_deals
