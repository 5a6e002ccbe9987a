import os
from shelfwise.plans import jobs
from shelfwise.sources.tables import CSV_OPTIONS, read_raw, table_path, write_table
from tests import helpers as h


def test_raw_inputs_read_the_same_from_csv(spark, data_dir, scratch):
    parquet = read_raw(spark, os.path.join(data_dir, "odd"))
    for name, df in (("raw_products", parquet.products), ("raw_customers", parquet.customers), ("raw_order_lines", parquet.order_lines)):
        write_table(df, scratch, name, formats=("csv",))
    csv = read_raw(spark, scratch, fmt="csv")
    for a, b in ((parquet.products, csv.products), (parquet.customers, csv.customers), (parquet.order_lines, csv.order_lines)):
        assert a.schema == b.schema
        assert a.count() == b.count()
        # CSV writes an empty string and NULL alike, so only rows holding an
        # empty string may differ after the round trip.
        empty = " OR ".join(f"`{f.name}` = ''" for f in a.schema.fields if f.dataType.simpleString() == "string")
        assert b.exceptAll(a).count() <= a.filter(empty).count()


def test_clean_lines_have_a_packed_csv_copy_of_every_row(spark, scratch):
    raw, out = os.path.join(scratch, "raw"), os.path.join(scratch, "clean")
    rows = [h.line("O1", "C1", "2025-01-05 10:00:00", "PRD-1"), h.line("O2", "C2", "2025/02/07 11:30:00", "PRD-2", qty=-2)]
    tables = {"raw_products": h.simple_catalogue(spark), "raw_customers": h.simple_customers(spark), "raw_order_lines": h.lines(spark, rows)}
    for name, df in tables.items():
        write_table(df, raw, name, formats=("parquet",))
    jobs.clean_raw_data(spark, raw, out)
    path = table_path(out, "order_lines", "csv")
    parts = [name for name in os.listdir(path) if name.startswith("part-")]
    assert parts and all(name.endswith(".csv.gz") for name in parts)
    copy = spark.read.options(**CSV_OPTIONS).csv(path)
    lines = spark.read.parquet(table_path(out, "order_lines"))
    columns = ["order_id", "customer_id", "product_id", "net_revenue"]
    found, expected = ([tuple(map(str, r)) for r in df.orderBy("order_id").select(*columns).collect()] for df in (copy, lines))
    assert found == expected and len(found) == 2
