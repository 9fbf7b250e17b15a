from bazaar.operators.columns import add_columns, append_rows, drop_columns


def test_add_drop_and_append(spark):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    added = add_columns(df, {"is_current": ("boolean", True), "v": ("string", "x")})
    assert added.columns == ["k", "v", "is_current"] and added.first().is_current is True
    assert drop_columns(added, ["v", "absent"]).columns == ["k", "is_current"]
    appended = append_rows(added, spark.createDataFrame([(2,)], "k int"), {"is_current": False})
    assert sorted(map(tuple, appended.collect())) == [(1, "a", True), (2, None, False)]
