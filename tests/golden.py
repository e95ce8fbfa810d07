"""A twelve-line order export that exercises every warehouse rule.

Everything here is made up for the tests: six customers, nine orders, one
product repeated within an order, an order with two ship dates, a half-cent
mean and NULL measures.
"""

GOLDEN_CSV = '''row_id,order_id,order_date,ship_date,ship_mode,customer_id,customer_name,segment,country,city,state,postal_code,region,product_id,category,sub_category,product_name,sales,quantity,discount,profit
1,O01,01-01-2020,03-01-2020,Standard,C1,Customer 1,Consumer,US,Dover,NH,03820,East,PA,Furniture,Desks,"Desk, 48""",1000.00,2,0.10,100.00
2,O01,01-01-2020,03-01-2020,Standard,C1,Customer 1,Consumer,US,Dover,NH,03820,East,PB,Furniture,Chairs,Chair,500.00,1,0,-20.00
3,O02,01-01-2020,04-01-2020,Standard,C1,Customer 1,Consumer,US,Dover,NH,03820,East,PA,Furniture,Desks,"Desk, 48""",500.00,1,0.20,50.00
4,O03,30-06-2020,02-07-2020,Standard,C1,Customer 1,Consumer,US,Dover,NH,03820,East,PC,Office,Paper,Paper,1000.00,4,0,200.00
5,O04,01-04-2020,03-04-2020,Standard,C2,Customer 2,Corporate,US,Dover,NH,03820,East,PA,Furniture,Desks,"Desk, 48""",1000.00,2,0,10.00
6,O05,31-03-2020,02-04-2020,Standard,C3,Customer 3,Corporate,US,Dover,NH,03820,East,PB,Furniture,Chairs,Chair,999.99,3,0.15,5.00
7,O06,01-12-2019,05-12-2019,Standard,C4,Customer 4,Home Office,US,Dover,NH,03820,East,PA,Furniture,Desks,"Desk, 48""",1000.00,2,0.10,30.00
8,O06,01-12-2019,05-12-2019,Standard,C4,Customer 4,Home Office,US,Dover,NH,03820,East,PA,Furniture,Desks,"Desk, 48""",600.00,1,0,20.00
9,O07,01-02-2020,03-02-2020,Standard,C5,Customer 5,Consumer,US,Dover,NH,03820,East,PA,Furniture,Desks,"Desk, 48""",100.005,1,0,1.00
10,O07,01-02-2020,06-02-2020,Standard,C5,Customer 5,Consumer,US,Dover,NH,03820,East,PB,Furniture,Chairs,Chair,50.00,1,0,2.00
11,O08,04-02-2020,06-02-2020,Standard,C5,Customer 5,Consumer,US,Dover,NH,03820,East,PC,Office,Paper,Paper,0.01,1,0,0.00
12,O09,01-05-2020,03-05-2020,Standard,C6,Customer 6,Consumer,US,Dover,NH,03820,East,PC,Office,Paper,Paper,,1,0,
'''


def golden_rows():
    import csv
    import io

    records = list(csv.reader(io.StringIO(GOLDEN_CSV, newline=""), quoting=csv.QUOTE_NOTNULL))
    return [tuple(r) for r in records[1:]]
