"""Connected components of a graph given as links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.llm.frames import saved

#: Links that one task connects by itself. Larger graphs take rounds over many tasks, with the same result.
ONE_TASK = 1_000_000


def _connect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if held:
        links = pa.Table.from_batches(held)
        nodes, place = np.unique(np.concatenate([links.column(c).to_numpy() for c in ("a", "b")]), return_inverse=True)
        a, b = np.split(place, 2)
        label = np.arange(len(nodes))
        while (apart := label[a] != label[b]).any():
            ends = np.stack([label[a[apart]], label[b[apart]]])
            np.minimum.at(label, ends.max(axis=0), ends.min(axis=0))
            while (label[label] != label).any():
                label = label[label]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], names=["node", "component"])


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node in ``links`` (a, b).

    Small graphs are connected by one task. In larger ones every round gives each node the smallest label around it and then that label's own
    label, so the rounds grow with the logarithm of the longest chain.
    """
    links = saved(links.select("a", "b").distinct(), "component-links")
    if links.count() <= ONE_TASK:
        return links.repartition(1).mapInArrow(_connect_batches, "node long, component long")
    both = saved(links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a")), "component-links")
    labels = saved(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component")), "component-labels")
    while True:
        around = (both.join(labels.withColumnRenamed("node", "other"), "other")
                      .groupBy("node").agg(F.min("component").alias("near")))
        nearer = labels.join(around, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        # Follow the label to where it points by now.
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        moved = saved(nearer.join(jump, "label", "left").select("node", "old", F.least("label", "further").alias("component")), "component-labels")
        labels = moved.select("node", "component")
        if not moved.where("component < old").take(1):
            return labels
