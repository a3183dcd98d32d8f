-- Expression: the epoch seconds in the column unix_time as a UTC time.
CASE WHEN unix_time <> 0 AND unix_time BETWEEN -62135596800 AND 253402300799
     THEN make_timestamp(unix_time * 1000000) END
