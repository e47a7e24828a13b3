-- uses: forward_fill
SELECT * FROM forward_fill WHERE NOT regexp_full_match(field, '(rsvd|reserved)[0-9]*')
