SELECT patronid,
       array_to_string([
           upper(word[:1]) || word[2:]
           FOR word IN string_split(lower(coalesce(nullif(firstname, ''), nullif(lastname, ''))), ' ')
       ], ' ') AS salutation
FROM patrons
