"""Connected components that grow as more links are found."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridbook.functions.components import connected_components, follow
from gridbook.session import stored

__all__ = ["connected_components", "with_links"]


def with_links(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels``, a result of ``connected_components``, after more ``links`` (a, b) have joined some of the components."""
    ends = follow(follow(links.select("a", "b"), "a", labels).drop("moved"), "b", labels).drop("moved")
    joined = connected_components(ends)
    return stored(follow(labels, "component", joined).drop("moved").unionByName(joined), "labels")
