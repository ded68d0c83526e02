-- Author text fields in cleaned form: whitespace and non-ASCII runs to one space, trimmed.
SELECT user_id,
       trim(regexp_replace(name, '[^\x00-\x08\x0E-\x1B\x21-\x7F]+', ' ', 'g'), ' ') AS name,
       trim(regexp_replace(description, '[^\x00-\x08\x0E-\x1B\x21-\x7F]+', ' ', 'g'), ' ') AS description,
       trim(regexp_replace(firm_name, '[^\x00-\x08\x0E-\x1B\x21-\x7F]+', ' ', 'g'), ' ') AS firm_name
FROM authors
