"""Laws of the jobs without exact expected-result SQL: bounds, idempotency, plan shape."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import sketches as SK
from shopflow.plans import etl, jobs, runs
from shopflow.plans.jobs import RUN_LOADED_AT
from shopflow.sources import warehouse as W
from shopflow import schemas as S


def _multiset(df):
    return sorted(map(repr, df.collect()))


def test_approx_units_bounds(spark, sf001):
    items = jobs.cart_line_items(spark, sf001)
    exact = {r.product_id: r.units for r in items.groupBy("product_id").agg(F.sum("quantity").alias("units")).collect()}
    total = sum(exact.values())
    est = {r.product_id: r.est_units for r in SK.approx_units_by_product(items).collect()}
    for pid, units in exact.items():
        if units >= 0.01 * total:
            assert pid in est
        if units < 0.005 * total:
            assert pid not in est
    for pid, value in est.items():
        assert abs(value - exact[pid]) <= 0.001 * total


def test_approx_units_bounds_with_small_summaries(spark, sf001):
    items = jobs.cart_line_items(spark, sf001).repartition(16)
    exact = {r.product_id: r.units for r in items.groupBy("product_id").agg(F.sum("quantity").alias("units")).collect()}
    total = sum(exact.values())
    k = 50
    est = {r.product_id: r.est_units for r in SK.approx_units_by_product(items, k=k, share=0.0).collect()}
    positive = sum(v for v in exact.values() if v > 0)
    for pid, value in est.items():
        assert exact[pid] - positive / (k + 1) - 1e-9 <= value <= exact[pid] + positive / (k + 1)


def test_approx_distinct_buyers_within_five_percent(spark, sf001):
    p = jobs.clean_products(spark, sf001)
    c = jobs.cart_line_items(spark, sf001)
    exact = {
        r.category: r.n
        for r in c.join(p, c.product_id == p.id)
        .where(p.category.isNotNull())
        .groupBy("category")
        .agg(F.countDistinct("user_id").alias("n"))
        .collect()
    }
    est = {r.category: r.est_buyers for r in SK.approx_distinct_buyers(c, p).collect()}
    assert set(est) == set(exact)
    for cat, n in exact.items():
        assert abs(est[cat] - n) <= 0.05 * n


def test_merge_batches_are_idempotent_and_independent_of_boundaries(spark, sf0001):
    carts = jobs.shop_carts(spark, sf0001)
    results = []
    for batches in (1, 3):
        database = runs.new_database(spark, "mergetest")
        table = f"`{database}`.`carts`"
        W.create_bucketed_table(spark, table, "carts", buckets=8)
        parts = runs.position_batches(carts, batches)
        for batch in parts:
            runs.merge_carts_batch(spark, table, batch, RUN_LOADED_AT)
        again = _multiset(W.read_merged(spark, table))
        runs.merge_carts_batch(spark, table, parts[-1], RUN_LOADED_AT)
        assert _multiset(W.read_merged(spark, table)) == again
        results.append(again)
    assert results[0] == results[1]


def test_older_batches_change_nothing_after_newer_ones(spark, sf0001):
    cases = (
        ("carts", jobs.shop_carts(spark, sf0001), runs.merge_carts_batch),
        ("users", jobs.shop_users(spark, sf0001), runs.merge_users_batch),
    )
    for entity, delivered, merge in cases:
        table = f"`{runs.new_database(spark, 'mergetest')}`.`{entity}`"
        W.create_bucketed_table(spark, table, entity, buckets=4)
        first, second = runs.position_batches(delivered, 2)
        for batch in (first, second):
            merge(spark, table, batch, RUN_LOADED_AT)
        once = _multiset(W.read_merged(spark, table))
        merge(spark, table, first, RUN_LOADED_AT)
        assert _multiset(W.read_merged(spark, table)) == once


def test_a_merge_stopped_before_its_switch_changes_nothing(spark, sf0001, monkeypatch):
    users = jobs.shop_users(spark, sf0001)
    table = f"`{runs.new_database(spark, 'mergetest')}`.`users`"
    W.create_bucketed_table(spark, table, "users", buckets=4)
    first, second = runs.position_batches(users, 2)
    runs.merge_users_batch(spark, table, first, RUN_LOADED_AT)
    before = _multiset(W.read_merged(spark, table))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(W, "_make_current", stop)
        runs.merge_users_batch(spark, table, second, RUN_LOADED_AT)
    assert _multiset(W.read_merged(spark, table)) == before
    runs.merge_users_batch(spark, table, second, RUN_LOADED_AT)
    single = f"`{runs.new_database(spark, 'mergetest')}`.`users`"
    W.create_bucketed_table(spark, single, "users", buckets=4)
    runs.merge_users_batch(spark, single, users, RUN_LOADED_AT)
    assert _multiset(W.read_merged(spark, table)) == _multiset(W.read_merged(spark, single))


def test_merge_empties_a_cart(spark):
    rows = [(1, 1, "2024-01-01T00:00:00Z", [(5, 1.0)], 0, 1), (1, 1, "2024-01-02T00:00:00Z", [], 1, 2)]
    schema = T.StructType(list(S.RAW_CARTS.fields) + [T.StructField("src_pos", T.LongType())])
    df = spark.createDataFrame(rows, schema)
    database = runs.new_database(spark, "mergetest")
    table = f"`{database}`.`carts`"
    W.create_bucketed_table(spark, table, "carts", buckets=4)
    runs.merge_carts_batch(spark, table, df.where("src_pos = 1"), RUN_LOADED_AT)
    assert W.read_merged(spark, table).count() == 1
    runs.merge_carts_batch(spark, table, df.where("src_pos = 2"), RUN_LOADED_AT)
    assert W.read_merged(spark, table).count() == 0


def test_load_twice_leaves_same_tables(spark, sf0001):
    database = runs.new_database(spark, "loadtest")
    raw = runs.shop_raw(spark, sf0001)
    etl.direct_load(spark, raw, database, RUN_LOADED_AT)
    first = {e: _multiset(W.scan(spark, database, e)) for e in W.ENTITIES}
    etl.direct_load(spark, raw, database, RUN_LOADED_AT)
    assert {e: _multiset(W.scan(spark, database, e)) for e in W.ENTITIES} == first
    users = W.scan(spark, database, "users")
    assert "password" not in users.columns
    assert users.count() == jobs.shop_users(spark, sf0001).count()


def test_fail_mode_keeps_first_write(spark, sf0001):
    clean = jobs.clean_products(spark, sf0001)
    table = f"`{runs.new_database(spark, 'modes')}`.`p`"
    assert W.load_table(clean, table, "fail")
    assert not W.load_table(clean.unionByName(clean), table, "fail")
    assert spark.table(table).count() == clean.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transforms_stay_in_the_jvm(spark, sf0001):
    for df in (
        jobs.clean_products(spark, sf0001),
        jobs.cart_line_items(spark, sf0001),
        jobs.clean_users(spark, sf0001),
        jobs.decode_user_text(spark, sf0001),
        jobs.units_by_product(spark, sf0001),
    ):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_line_items_and_users_do_not_shuffle(spark, sf0001):
    for df in (jobs.cart_line_items(spark, sf0001), jobs.clean_users(spark, sf0001)):
        assert "Exchange" not in _plan(df)


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.units_by_product(spark, sf0001))
    assert "description" not in plan and "image" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from shopflow.operators.products import clean_products

    raw = jobs.shop_products(spark, sf0001)
    base = _multiset(clean_products(raw, RUN_LOADED_AT))
    for n in (1, 5, 13):
        assert _multiset(clean_products(raw.repartition(n), RUN_LOADED_AT)) == base


def test_unconformed_load_keeps_the_password(spark, sf0001):
    database = runs.new_database(spark, "loadtest")
    etl.direct_load(spark, runs.shop_raw(spark, sf0001), database, RUN_LOADED_AT, conform_columns=False)
    assert "password" in W.scan(spark, database, "users").columns


def test_dashboard_figures_equal_the_reports(spark, sf0001):
    figures = {}
    for r in runs.dashboard_reports(spark, sf0001).collect():
        figures.setdefault(r.figure, []).append(r.value)
    assert len(figures) == 7
    for name, values in figures.items():
        report = getattr(jobs, name)(spark, sf0001)
        rows = report.select(F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"})).collect()
        assert sorted(values) == sorted(row[0] for row in rows), name


def test_loading_twice_into_a_named_warehouse_leaves_the_same_tables(spark, sf0001):
    database = runs.new_database(spark, "named")
    contents = []
    for _ in range(2):
        runs.direct_etl(spark, sf0001, database)
        contents.append([_multiset(W.scan(spark, database, e).drop("loaded_at")) for e in W.ENTITIES])
    assert contents[0] == contents[1]


def test_staged_run_and_jdbc_load(spark, sf0001, tmp_path):
    from shopflow.operators.carts import cart_line_items
    from shopflow.operators.products import clean_products
    from shopflow.operators.users import clean_users

    raw = runs.shop_raw(spark, sf0001)
    clean = {
        "products": clean_products(raw["products"], RUN_LOADED_AT),
        "carts": cart_line_items(raw["carts"], RUN_LOADED_AT),
        "users": clean_users(raw["users"], RUN_LOADED_AT),
    }
    url = f"jdbc:derby:memory:w{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": runs.DERBY_DRIVER}
    etl.load_stage_jdbc(clean, url, props)
    for entity in W.ENTITIES:
        back = spark.read.format("jdbc").options(url=url, dbtable=entity, **props).load()
        assert back.count() == clean[entity].count()
        assert [c.lower() for c in back.columns] == list(S.WAREHOUSE_COLUMNS[entity])


def test_command_line_lists_and_runs(spark, sf0001, capsys):
    from shopflow.__main__ import main

    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "units_by_product" in listed and "shop_raw" not in listed
    main(["kpi_summary", sf0001, "--rows", "1"])
    assert "total_products" in capsys.readouterr().out


def test_bucket_count_is_kept_with_the_table(spark):
    table = f"`{runs.new_database(spark, 'buckets')}`.`t`"
    W.create_bucketed_table(spark, table, "users", buckets=8)
    assert W.table_buckets(spark, table) == 8


def test_merge_rewrites_only_touched_buckets(spark):
    table = f"`{runs.new_database(spark, 'buckets')}`.`t`"
    W.create_bucketed_table(spark, table, "users", buckets=64)
    schema = S.warehouse_schema("users")

    def rows(ids, email):
        return spark.createDataFrame(
            [(i, email, "u", "n", "c", "z", "p", RUN_LOADED_AT) for i in ids], schema
        )

    first = rows(range(1, 41), "old")
    W.merge_by_key(spark, table, first, first.select("id"), "id")
    update = rows([7], "new")
    W.merge_by_key(spark, table, update, update.select("id"), "id")
    out = {r.id: r.email for r in W.read_merged(spark, table).collect()}
    assert len(out) == 40 and out[7] == "new" and out[8] == "old"


def test_range_buckets_keep_untouched_ranges(spark):
    table = f"`{runs.new_database(spark, 'ranges')}`.`t`"
    W.create_bucketed_table(spark, table, "users", key_range=10)
    assert W.table_bucket_rule(spark, table) == ("range", 10)
    schema = S.warehouse_schema("users")

    def rows(ids, email):
        return spark.createDataFrame(
            [(i, email, "u", "n", "c", "z", "p", RUN_LOADED_AT) for i in ids], schema
        )

    first = rows(range(1, 41), "old")
    W.merge_by_key(spark, table, first, first.select("id"), "id")
    update = rows([7, 45], "new")
    W.merge_by_key(spark, table, update, update.select("id"), "id")
    out = {r.id: r.email for r in W.read_merged(spark, table).collect()}
    assert len(out) == 41 and out[7] == "new" and out[45] == "new" and out[8] == "old"
    parts = [r[0].split("/") for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    assert {bucket for bucket, _ in parts} == {f"_bucket={b}" for b in range(5)}
    versions = {b: {v for bucket, v in parts if bucket == f"_bucket={b}"} for b in range(5)}
    # Buckets 0 and 4 were written by the second merge, the others only by the first.
    assert versions[1] == versions[2] == versions[3] and versions[1] < versions[0] and versions[4] != versions[1]


def test_missing_key_rows_match_an_anti_join(spark):
    from shopflow.operators.sales import rows_with_missing_keys

    facts = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (4, "d"), (4, "e")], "k long, v string")
    known = spark.createDataFrame([(1,), (None,), (3,)], "id long")
    got = sorted(r.v for r in rows_with_missing_keys(facts, "k", known, "id").collect())
    want = sorted(r.v for r in facts.join(known.withColumnRenamed("id", "k"), "k", "left_anti").collect())
    assert got == want == ["b", "c", "d", "e"]


def test_latest_merge_ignores_replays_and_older_rows(spark, sf0001):
    from shopflow.operators.carts import latest_cart_versions

    carts = jobs.shop_carts(spark, sf0001)
    table = f"`{runs.new_database(spark, 'latest')}`.`carts`"
    W.create_bucketed_table(spark, table, carts.schema, buckets=8)
    newer = carts.where("src_pos > 1000")
    older = carts.where("src_pos <= 1000")
    for part in (newer, older, newer, carts):
        W.merge_latest(spark, table, latest_cart_versions(part), "id", "src_pos")
    assert _multiset(W.read_merged(spark, table)) == _multiset(latest_cart_versions(carts))


def test_repeated_staged_load_and_one_load_time(spark, sf0001):
    clean_dir = runs.new_work_dir(spark, "clean")
    etl.transform_stage(runs.snapshot_raw(spark, sf0001), clean_dir, None, "src_pos")
    clean = etl.read_clean_snapshots(spark, clean_dir)
    stamps = set()
    for df in clean.values():
        stamps |= {r.loaded_at for r in df.select("loaded_at").distinct().collect()}
    assert len(stamps) == 1
    database = runs.new_database(spark, "staged")
    first = etl.load_stage(spark, clean, database).collect()
    tables = {e: _multiset(W.scan(spark, database, e)) for e in W.ENTITIES}
    assert etl.load_stage(spark, clean, database).collect() == first
    assert {e: _multiset(W.scan(spark, database, e)) for e in W.ENTITIES} == tables


def test_restart_after_a_stop_gives_the_same_tables(spark, sf0001):
    raw = runs.shop_raw(spark, sf0001)
    clean_run = runs.new_database(spark, "once")
    etl.direct_load(spark, raw, clean_run, RUN_LOADED_AT)
    stopped = runs.new_database(spark, "stopped")
    # A run stopped after the products table: only that table was replaced.
    from shopflow.operators.products import clean_products

    W.create_tables(spark, stopped)
    W.replace_table(clean_products(raw["products"], RUN_LOADED_AT), stopped, "products")
    etl.direct_load(spark, raw, stopped, RUN_LOADED_AT)
    for entity in W.ENTITIES:
        assert _multiset(W.scan(spark, stopped, entity)) == _multiset(W.scan(spark, clean_run, entity))


def test_hot_keys_are_reduced_before_shuffles(spark, sf0001):
    # Line items are summed per product map-side before the join ...
    plan = _plan(jobs.units_by_product(spark, sf0001))
    assert "partial_sum" in plan
    # ... and product dedup keeps one row per id in each partition before its shuffle.
    plan = _plan(jobs.clean_products(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # Distinct carts per user come from two hash aggregations, not an Expand.
    assert "Expand" not in _plan(jobs.user_activity(spark, sf0001))


def test_command_line_saves_parquet(spark, sf0001, tmp_path):
    from shopflow.__main__ import main

    out = str(tmp_path / "units")
    main(["units_by_product", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == jobs.units_by_product(spark, sf0001).count()


def test_staged_run_creates_its_database(spark, sf0001):
    from shopflow.session import unique_name

    database = unique_name("fresh")
    raw = {
        e: df.withColumn("src_file", F.lit("page-1")).withColumnRenamed("src_pos", "src_index")
        for e, df in runs.shop_raw(spark, sf0001).items()
    }
    work = runs.new_work_dir(spark, "run")
    counts = {r.table_name: r.rows for r in etl.staged_run(spark, raw, work, database).collect()}
    assert counts["products"] == jobs.clean_products(spark, sf0001).count()
