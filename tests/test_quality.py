import os

from pyspark.sql import functions as F

from basketlens.plans.quality_reports import _missing, approx_column_profile


def test_approx_profile_is_close_and_exact_for_small_columns(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        got = {r["column_name"]: r for r in approx_column_profile(spark, data_dir).collect()}
        lines = spark.read.parquet(os.path.join(data_dir, "order_lines.parquet"))
        n = lines.count()
        exact = lines.agg(*[F.count_distinct(F.when(~_missing(lines, c), F.col(c))).alias(c)
                            for c in lines.columns]).first()
        filled = lines.agg(*[F.count(F.when(~_missing(lines, c), F.lit(1))).alias(c)
                             for c in lines.columns]).first()
        assert set(got) == set(lines.columns)
        for c in lines.columns:
            assert got[c]["non_null"] == filled[c]
            assert got[c]["missing"] == n - filled[c]
            if exact[c] <= 100:
                assert got[c]["approx_unique"] == exact[c]
            else:
                assert abs(got[c]["approx_unique"] - exact[c]) <= 0.05 * exact[c]
