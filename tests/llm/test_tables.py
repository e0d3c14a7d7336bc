"""Tests for the DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import functions as F

from reviewloom.llm.quality_rules import apply_quality_rules
from reviewloom.llm.tables import stored, with_derived_columns
from tests.helpers import assert_rows
from tests.llm.corpora import make_corpus


def optimised_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filter_on_derived_column_does_not_reevaluate_udf(spark):
    length_udf = F.arrow_udf(lambda texts: pc.utf8_length(texts), "int")
    docs_df = stored(make_corpus(spark, [(1, "a"), (2, "abc"), (3, None)]))
    derived_df = with_derived_columns(
        docs_df, length_udf("text"), lambda value: {"length": value, "twice": 2 * value}
    )
    filtered_df = derived_df.where("length > 1 OR length IS NULL").select(
        "doc_id", "twice"
    )
    assert optimised_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_rows(filtered_df, [(2, 6), (3, None)])


def test_filter_on_quality_verdict_does_not_retokenize_text(spark):
    verdicts_df = apply_quality_rules(stored(make_corpus(spark, [(1, "a")])), [])
    assert (
        optimised_plan(verdicts_df.where("kept")).count("split(")
        == optimised_plan(verdicts_df).count("split(")
        == 1
    )
