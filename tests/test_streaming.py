"""Streaming loads: the result equals the batch table however the input is cut
into micro-batches and however often the job stops and restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from helpers import normalise
from mktlens.operators import derive as D
from mktlens.sources.tables import read_raw
from mktlens.streaming import changes
from mktlens.streaming import jobs as S


def _split_files(src: str, dest, parts: int, repeat_first: bool = False):
    """Cut one Parquet table into ``parts`` files, in file order; optionally repeat the first slice at the end."""
    t = pq.read_table(src)
    n = t.num_rows
    step = (n + parts - 1) // parts
    folders = []
    for i in range(parts):
        folder = dest / f"part{i:03d}"
        folder.mkdir()
        pq.write_table(t.slice(i * step, step), folder / "data.parquet")
        folders.append(folder)
    if repeat_first:
        folder = dest / f"part{parts:03d}"
        folder.mkdir()
        pq.write_table(t.slice(0, step), folder / "data.parquet")
        folders.append(folder)
    return folders


def _stage(folders, landing, upto):
    """Make the first ``upto`` files visible in the landing folder, oldest first."""
    import os
    import shutil

    for i, f in enumerate(folders[:upto]):
        target = landing / f"f{i:03d}.parquet"
        if not target.exists():
            shutil.copyfile(f / "data.parquet", target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_engagement_upsert_survives_restarts(spark, odd, tmp_path):
    folders = _split_files(f"{odd}/engagement.parquet", tmp_path, 5, repeat_first=True)
    landing = tmp_path / "landing"
    landing.mkdir()
    posts = read_raw(spark, odd, "posts")
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")
    for upto in (2, 4, 6):  # three runs on the same checkpoint, each resuming
        _stage(folders, landing, upto)
        out = S.run_engagement_upsert(spark, str(landing), posts, target, ckpt, max_files=1)
    want = D.build_engagement(D.build_posts(posts), read_raw(spark, odd, "engagement"))
    assert normalise(out.collect()) == normalise(want.collect())


def test_orders_ingest_is_exactly_once_across_restarts(spark, odd, tmp_path):
    folders = _split_files(f"{odd}/purchases.parquet", tmp_path, 4, repeat_first=True)
    landing = tmp_path / "landing"
    landing.mkdir()
    products = read_raw(spark, odd, "products")
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")
    for upto in (1, 3, 5):
        _stage(folders, landing, upto)
        out = S.run_orders_ingest(spark, str(landing), products, target, ckpt, max_files=2)
    want = D.build_orders(read_raw(spark, odd, "purchases"), products)
    got = out.collect()
    assert len(got) == len({r.OrderID for r in got})
    assert normalise(got) == normalise(want.select(*out.columns).collect())


def test_campaign_spend_does_not_depend_on_batches(spark, odd, tmp_path):
    folders = _split_files(f"{odd}/campaign_daily.parquet", tmp_path, 3, repeat_first=True)
    landing = tmp_path / "landing"
    landing.mkdir()
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")
    for upto in (2, 4):
        _stage(folders, landing, upto)
        out = S.run_campaign_spend(spark, str(landing), target, ckpt, max_files=1)
    one_go = S.campaign_spend_stream(spark, odd)
    assert normalise(out.collect()) == normalise(one_go.collect())


def test_first_batch_without_known_posts_does_not_block_the_stream(spark, odd, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    posts, snapshots = read_raw(spark, odd, "posts"), pq.read_table(f"{odd}/engagement.parquet")
    unknown = snapshots.slice(0, 3)
    at = unknown.schema.get_field_index("PostID")
    pq.write_table(unknown.set_column(at, unknown.schema.field(at), [[-1, -2, -3]]), landing / "f0.parquet")
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")
    assert S.run_engagement_upsert(spark, str(landing), posts, target, ckpt).count() == 0
    pq.write_table(snapshots, landing / "f1.parquet")
    out = S.run_engagement_upsert(spark, str(landing), posts, target, ckpt)
    want = D.build_engagement(D.build_posts(posts), read_raw(spark, odd, "engagement"))
    assert normalise(out.collect()) == normalise(want.collect())


def test_batch_that_fails_after_its_write_is_replayed_without_loss(spark, odd, tmp_path, monkeypatch):
    folders = _split_files(f"{odd}/campaign_daily.parquet", tmp_path, 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    target, ckpt = str(tmp_path / "target"), str(tmp_path / "ckpt")
    _stage(folders, landing, 1)
    S.run_campaign_spend(spark, str(landing), target, ckpt, compact=True)
    _stage(folders, landing, 3)
    append = changes.append

    def write_then_fail(*args):
        append(*args)
        raise OSError("stopped before the batch was committed")

    monkeypatch.setattr(changes, "append", write_then_fail)
    with pytest.raises(Exception):
        S.run_campaign_spend(spark, str(landing), target, ckpt, max_files=1)
    monkeypatch.undo()
    out = S.run_campaign_spend(spark, str(landing), target, ckpt, max_files=1)
    want = normalise(S.campaign_spend_stream(spark, odd).collect())
    assert normalise(out.collect()) == want
    again = S.run_campaign_spend(spark, str(landing), target, ckpt, compact=True)
    assert normalise(again.collect()) == want


def test_registered_streams_resume_in_given_folders(spark, odd, tmp_path):
    for job in (S.engagement_snapshot_upsert, S.orders_stream_ingest, S.campaign_spend_stream):
        target, ckpt = str(tmp_path / job.__name__), str(tmp_path / f"{job.__name__}_ckpt")
        first = normalise(job(spark, odd, target, ckpt).collect())
        assert first and normalise(job(spark, odd, target, ckpt).collect()) == first
