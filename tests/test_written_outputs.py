"""Files the jobs write: formats, order, single-file rankings, and what readers accept."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows, tables_dir
from ripple import schemas
from ripple.plans import graph_jobs as GJ
from ripple.plans import pagerank_jobs as PJ
from ripple.plans import ranking_jobs as RJ
from ripple.sources import textformats as TF


def text_lines(folder: str) -> list[str]:
    files = sorted(glob.glob(os.path.join(folder, "part-*")))
    out = []
    for f in files:
        with open(f, encoding="utf-8") as handle:
            out.extend(handle.read().splitlines())
    return out


def test_ranking_job_writes_partials_and_one_ordered_file(spark, scratch):
    where = tables_dir("sf0.001")
    top = RJ.retweet_ranking_job(spark, where, intermediate=scratch + "/p", output=scratch + "/r")
    ranked = spark_rows(top)
    final_files = glob.glob(os.path.join(scratch, "r", "part-*"))
    assert len([f for f in final_files if os.path.getsize(f) > 0]) == 1
    lines = text_lines(scratch + "/r")
    expected = [f"{r['screen_name']}\t{r['total_retweets']}" for r in sorted(top.collect(), key=lambda r: r["rank"])]
    assert lines == expected
    partial_names = [line.split("\t")[0] for line in text_lines(scratch + "/p")]
    assert len(partial_names) == len(set(partial_names))
    # Rerunning replaces the outputs instead of failing.
    again = RJ.retweet_ranking_job(spark, where, intermediate=scratch + "/p", output=scratch + "/r")
    assert spark_rows(again) == ranked


def test_graph_job_writes_graph_and_weight(spark, scratch):
    where = tables_dir("sf0.001")
    adjacency = {r["src"]: r["dsts"] for r in GJ.graph_building_job(spark, where, scratch).collect()}
    graph = text_lines(scratch + "/graph")
    weight = text_lines(scratch + "/weight")
    assert len(graph) == len(weight) == len(adjacency)
    for line in graph:
        src, targets = line.split("\t")
        assert targets.startswith(",")
        assert targets[1:].split(",") == adjacency[src]
    assert all(line.split("\t")[1] == "1" for line in weight)
    # The saved graph reads back as the same edges.
    rows = [("graph/" + str(i), i, line) for i, line in enumerate(graph)]
    back = TF.graph_edges(spark.createDataFrame(rows, schemas.LINE))
    assert back.count() == sum(len(v) for v in adjacency.values())


def test_network_lines_read_back(spark, scratch):
    where = tables_dir("sf0.001")
    network = PJ.influencer_network_job(spark, where, output=scratch + "/n")
    lines = text_lines(scratch + "/n")
    rows = [("scored/x", i, line) for i, line in enumerate(lines)]
    back = {r["src"]: (r["score"], r["dsts"]) for r in TF.read_scored_adjacency(
        spark.createDataFrame(rows, schemas.LINE)).collect()}
    vertices = {r["src"]: r["src_score"] for r in network.collect()}
    assert set(back) == set(vertices) and len(vertices) == 20
    for src, (score, dsts) in back.items():
        assert score == vertices[src]
        want = sorted(r["dst"] for r in network.where(F.col("src") == src).collect() if r["dst"])
        assert dsts == want
    assert sum(vertices.values()) == pytest.approx(20.0)


def test_pagerank_job_writes_the_next_snapshot_once(spark, scratch):
    where = tables_dir("sf0.01")
    first = spark_rows(PJ.pagerank_job(spark, where, output=scratch))
    snapshot = os.path.join(scratch, "iteration_4", "weight")
    assert os.path.exists(os.path.join(snapshot, "_SUCCESS"))
    stamp = os.path.getmtime(os.path.join(snapshot, "_SUCCESS"))
    again = spark_rows(PJ.pagerank_job(spark, where, output=scratch))
    assert again == first
    assert os.path.getmtime(os.path.join(snapshot, "_SUCCESS")) == stamp


def test_scored_adjacency_lines_round_trip(spark, scratch):
    where = tables_dir("sf0.01")
    rows = PJ.write_scored_adjacency(spark, where, output=scratch + "/s")
    lines = text_lines(scratch + "/s")
    back = TF.read_scored_adjacency(
        spark.createDataFrame([("scored/x", i, v) for i, v in enumerate(lines)], schemas.LINE))
    assert sorted((r["src"], r["score"], r["dsts"]) for r in back.collect()) == sorted(
        (r["src"], r["score"], r["dsts"]) for r in rows.collect())
