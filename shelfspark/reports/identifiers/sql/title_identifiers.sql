SELECT DISTINCT bid,
       upper(regexp_replace(split_part(worddata, ' ', 1), '[^0-9xX]', '', 'g')) AS identifier
FROM {{identifier_tags}}
WHERE length(identifier) >= 8 AND trim(identifier, '0') <> ''
