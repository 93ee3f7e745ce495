"""Views as a source. Reading a view is refused unless views are enabled,
because a view may run arbitrary work each time it is read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


class ViewsDisabled(Exception):
    """A view was read while views are not enabled."""


def create_view(spark: SparkSession, name: str, frame: DataFrame) -> None:
    """Register ``frame`` as a session view named ``name``."""
    frame.createOrReplaceTempView(name)


def read_view(
    spark: SparkSession,
    name: str,
    columns: list[str] | None = None,
    where: Column | None = None,
    views_enabled: bool = False,
) -> DataFrame:
    """Read a view with a projection and a filter; Catalyst folds both into the view's plan."""
    if not views_enabled:
        raise ViewsDisabled(f"reading view {name!r} needs views to be enabled")
    df = spark.table(name)
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df
