SELECT * FROM ${stg_content_category}
