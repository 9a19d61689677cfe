SELECT * FROM raw_content
