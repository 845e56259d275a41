SELECT row_id, clean_title, clean_content FROM ${silver_rows}
