SELECT count(*) AS records_processed FROM clean_sales
