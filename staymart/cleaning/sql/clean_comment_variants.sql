SELECT id,
    regexp_replace(comments, '(https?://|www\.)[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+', '', 'g') AS without_urls,
    trim(regexp_replace(without_urls, '[\p{Z}\x09-\x0D\x1C-\x1F\x85]+', ' ', 'g'), ' ') AS cleaned,
    replace(cleaned, '"', '""') AS quotes_doubled
FROM raw_reviews
