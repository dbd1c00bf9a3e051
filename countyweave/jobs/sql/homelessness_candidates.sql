SELECT * FROM rounded_counts SEMI JOIN load_dim_coc USING (coc_code) WHERE year = 2023
