SELECT split, id, length(original_title)::INTEGER AS original_title_letter_count,
    len(regexp_extract_all(original_title, word))::INTEGER AS original_title_word_count,
    len(regexp_extract_all(title, word))::INTEGER AS title_word_count,
    len(regexp_extract_all(overview, word))::INTEGER AS overview_word_count,
    len(regexp_extract_all(tagline, word))::INTEGER AS tagline_word_count
FROM (SELECT *, '[^\p{Z}\x09-\x0d\x1c-\x1f\x85]+' AS word FROM films)
