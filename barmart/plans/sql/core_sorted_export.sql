SELECT row_number() OVER (ORDER BY ticker, date) AS line_no, * FROM {{kept_core}}
