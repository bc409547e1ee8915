"""Crawl-item cleaning stages on hand-made fragments."""
from threadlens.operators import clean

# Raw fragments and the expected results of the full cleaning and of flattening.
CASES = [
    (["\n Hi\tthere ", "", "ok"], "Hi there ok", " Hithere   ok"),
    ([" {not json} ", "x"], "x", " {not json}  x"),
    (["a\n\nb", "{open"], "a  b {open", "ab {open"),
    ([" z\r"], "z", " z\r"),
    ([], "", ""),
]


def test_stages_keep_array_length(spark):
    df = spark.createDataFrame([(["\t{a} ", " b\n", "{x}", ""],)], "fragments array<string>")
    normalized = clean.normalize_whitespace(df).first().fragments
    assert normalized == ["{a}", "b", "{x}", ""]
    blanked = clean.blank_json_fragments(df).first().fragments
    assert blanked == ["\t{a} ", " b\n", "", ""]


def test_validate_posts_names_fields_in_order(spark):
    rows = [("t", "a", "c"), (None, "", "c"), ("t", None, None), ("", " ", "")]
    df = spark.createDataFrame(rows, "topic string, author string, content string")
    got = [r.missing for r in clean.validate_posts(df).collect()]
    assert got == [[], ["topic", "author"], ["author", "content"], ["topic", "content"]]


def test_drop_null_and_empty(spark):
    rows = [("t", "a", ""), ("t", "a", "x"), ("t", None, "x"), ("t", "a", "x")]
    df = spark.createDataFrame(rows, "topic string, author string, content string")
    assert clean.drop_null_posts(df).count() == 3
    assert clean.drop_empty_content(df).count() == 2
    assert clean.drop_empty_content(df).columns == ["author", "content"]


def test_missing_uses_no_python(spark):
    df = spark.createDataFrame([("t", "a", "c")], "topic string, author string, content string")
    plan = clean.validate_posts(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
