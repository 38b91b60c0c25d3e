"""Earlier result files, compressed or plain under the same kind of name; all values are made up."""

from __future__ import annotations

import gzip

import pytest

from perivox.sources.earlier import read_earlier_chunks, read_earlier_points

POINTS = ("root_id,x,y,z,0,1,level2_id,distance_to_level2,pred_label,a/b_posterior,c_posterior\n"
          "864691135000000001,1.0,2.0,3.0,0.1,-0.25,9007199254740993,5.5,a/b,0.75,0.25\n"
          "864691135000000001,1.0,2.0,3.0,0.1,,,,,,\n")
CHUNKS = ("root_id,level2_id,x,y,z,size_nm3,area_nm2,n_embedding_pts,a/b_posterior,c_posterior,pred_label\n"
          "7,9007199254740993,1.0,2.0,3.0,10,5,3.0,0.5,0.5,c\n7,8,1.0,2.0,3.0,,,,,,\n")


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "4_segclr_features.csv.gz").write_text(POINTS)
    (tmp_path / "5_segclr_features.csv.gz").write_bytes(gzip.compress(POINTS.encode()))
    (tmp_path / "4_level2_features.csv.gz").write_text(CHUNKS)
    (tmp_path / "15_level2_features.csv.gz").write_bytes(gzip.compress(CHUNKS.encode()))
    (tmp_path / "notes.csv.gz").write_text("something else")
    return str(tmp_path)


def test_both_sorts_of_files(spark, folder):
    boxes = spark.createDataFrame([(4, "four"), (5, "five")], "box_id long, box_name string")
    found = read_earlier_points(spark, folder, boxes, ["a/b", "c"], 2).orderBy("box_id", "level2_id").collect()
    assert [(r.box_id, r.box_name, r.level2_id) for r in found] == [
        (4, "four", None), (4, "four", 9007199254740993), (5, "five", None), (5, "five", 9007199254740993)]
    assert {r.root_id for r in found} == {864691135000000001}
    assert found[1].embedding == pytest.approx([0.1, -0.25]) and found[0].embedding[1] is None
    assert (found[3].a_b_posterior, found[3].pred_label, found[2].pred_label) == (0.75, "a/b", None)
    chunks = read_earlier_chunks(spark, folder, boxes, ["a/b", "c"]).collect()
    assert sorted((r.box_id, r.box_name or "", r.level2_id, r.n_embedding_pts or 0) for r in chunks) == [
        (4, "four", 8, 0), (4, "four", 9007199254740993, 3), (15, "", 8, 0), (15, "", 9007199254740993, 3)]


def test_no_files_and_other_columns(spark, folder, tmp_path):
    boxes = spark.createDataFrame([], "box_id long, box_name string")
    assert read_earlier_points(spark, f"{folder}/none", boxes, ["a/b", "c"], 2).count() == 0
    (tmp_path / "6_segclr_features.csv.gz").write_text(POINTS.replace("root_id,x,y", "x,root_id,y"))
    with pytest.raises(Exception, match="CSV header"):
        read_earlier_points(spark, folder, boxes, ["a/b", "c"], 2).collect()
