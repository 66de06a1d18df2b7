"""Fixed-schema sales CSV reading and the metric finaliser."""

import math

from salescope.functions.numeric import finalize_metrics

# Made-up landed CSV lines: a full row, a short row, a row with extra fields and a fractional quantity.
CSV = """transaction_id,order_date,customer_id,customer_name,customer_segment,product_id,product_name,category,sub_category,region,state,city,sales_channel,quantity,unit_price,discount,revenue,cost,profit,payment_method,order_status
T1,2024-01-15,U1,Ada Lane,Consumer,P1,Desk Lamp,Electronics,Lamps,South,Kestmark,Ashmouth,Online,2,100.0,0.1,180.0,120.0,60.0,UPI,Completed
T2,2024-01-16,U2,Bo,Consumer
T3,2024-01-17,U3,Cy,Consumer,P1,Desk Lamp,Electronics,Lamps,South,Kestmark,Ashmouth,Online,2.5,abc,,180.0,120.0,60.0,UPI,Completed,extra
"""


def test_finalize_metrics(spark):
    df = spark.createDataFrame(
        [(1, 2.675, 1.0 / 3), (2, float("nan"), None), (3, float("inf"), -2.005)], "k int, a double, b double"
    )
    out = {r.k: r for r in finalize_metrics(df).collect()}
    assert (out[1].a, out[1].b) == (2.68, 0.33)
    assert (out[2].a, out[2].b) == (0.0, None)
    assert (out[3].a, out[3].b) == (0.0, -2.01)
    assert not any(math.isnan(v) for r in out.values() for v in (r.a,) if v is not None)
