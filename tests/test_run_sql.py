import os

import pytest

from shelfwise.plans import reports
from shelfwise.plans.jobs import STAR_TABLES, run_report_files, run_sql, run_sql_file
from shelfwise.sources.tables import publish_version, table_path


def test_comments_and_files_run_and_writes_do_not(spark, scratch):
    spark.range(5).createOrReplaceTempView("numbers")
    query = "-- made-up report\nWITH big AS (SELECT id FROM numbers WHERE id > 2) SELECT * FROM big ORDER BY id DESC; "
    assert [r[0] for r in run_sql(spark, query).collect()] == [4, 3]
    path = os.path.join(scratch, "report.sql")
    with open(path, "w") as file:
        file.write(query)
    assert run_sql_file(spark, path).count() == 2
    for write in ("DROP VIEW numbers", "WITH x AS (SELECT 1 AS a) INSERT INTO numbers SELECT a FROM x", "SET a.b=1"):
        with pytest.raises(ValueError):
            run_sql(spark, write)
    assert spark.table("numbers").count() == 5


def test_report_files_replace_results_and_refuse_writes(spark, scratch):
    star, sql, out = (os.path.join(scratch, name) for name in ("star", "sql", "out"))
    for name in STAR_TABLES:
        spark.range(3).write.parquet(table_path(os.path.join(star, "v-1"), name))
    publish_version(spark, star, "v-1")
    os.mkdir(sql)

    def save(name, text):
        with open(os.path.join(sql, name), "w") as file:
            file.write(text)

    save("orders.sql", "-- all orders\nSELECT * FROM fact_orders")
    assert [tuple(r) for r in run_report_files(spark, star, out, sql).collect()] == [("orders", 3)]
    save("orders.sql", "SELECT * FROM fact_orders WHERE id > 0")
    assert run_report_files(spark, star, out, sql).first()["row_count"] == 2
    save("orders.sql", "SELECT 1 AS one")
    save("zz.sql", "DROP VIEW fact_orders")
    with pytest.raises(ValueError):
        run_report_files(spark, star, out, sql)
    assert spark.read.parquet(table_path(out, "orders")).count() == 2


def test_a_refused_file_stops_the_job_before_anything_is_read_or_published(spark, scratch):
    with open(os.path.join(scratch, "a.sql"), "w") as file:
        file.write("DROP VIEW fact_orders")
    with pytest.raises(ValueError, match="only SELECT"):  # the raw folder does not even exist
        reports.run_report_files(spark, os.path.join(scratch, "no-such-folder"), scratch)
