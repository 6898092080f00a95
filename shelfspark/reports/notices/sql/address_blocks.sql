SELECT p.patronid, n.noticebranch,
       if(b.address1 <> '',
          concat_ws(chr(10), nullif(b.name, ''), b.address1,
                    nullif(concat_ws(' ', nullif(b.city, ''), nullif(b.zipcode, '')), '')),
          '1 Main St' || chr(10) || 'Central ZZ 00100') AS sender,
       if(b.address1 <> '', concat_ws(' at ', nullif(b.name, ''), nullif(b.phone, '')),
          'Head office at 555-0100') AS contact,
       concat_ws(chr(10),
                 nullif(concat_ws(' ', nullif(firstname, ''), nullif(lastname, '')), ''),
                 nullif(street1, ''),
                 nullif(concat_ws(' ', nullif(city1, ''), nullif(state1, ''), nullif(zip1, '')), '')
                ) AS recipient,
       s.salutation
FROM (SELECT DISTINCT patronid, noticebranch FROM {{unsent_letter_notices}}) n
JOIN patrons p ON p.patronid = nullif(n.patronid, '')
JOIN {{salutations}} s ON s.patronid = p.patronid
JOIN code_lists b ON b.kind = 'branch' AND b.code = n.noticebranch::VARCHAR
