SELECT row_id, mentioned_commodities, commodity_count FROM ${silver_rows}
