-- uses: daily_sales
SELECT * FROM daily_sales
