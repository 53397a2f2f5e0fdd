-- The orders with their date parsed; it is null unless writing it out again gives the same text.
SELECT * EXCLUDE parsed REPLACE (if(strftime(parsed, '%Y-%m-%d %H:%M:%S') = order_date, parsed, NULL) AS order_date)
FROM (SELECT *, try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS parsed FROM sales_orders)
