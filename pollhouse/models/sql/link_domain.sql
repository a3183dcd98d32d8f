-- Expression: the domain of the column url.
CASE WHEN url IS NULL OR url = '' THEN 'self'
     ELSE split_part(replace(replace(url, 'https://', ''), 'http://', ''), '/', 1) END
