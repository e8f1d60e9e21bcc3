SELECT doc_id FROM documents
WHERE lang = 'en' AND list_has_all(regexp_extract_all(lower(text), '[\pL\p{Nd}]+'), ['thing', 'then'])
