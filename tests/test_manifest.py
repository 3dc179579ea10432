"""Listing, sidecar and manifest rules on small listings built here."""

from __future__ import annotations

from datetime import datetime

from phototrace.operators import manifest
from phototrace.schemas import LISTING, SIDECARS
from phototrace.sources import listing as listing_src

B = "bucket-a"
ROOT = "root/"
T = datetime(2024, 1, 1)


def listing_df(spark, keys, bucket=B):
    rows = [(bucket, k, '"abc"', 1, T) for k in keys]
    return spark.createDataFrame(rows, LISTING)


def sidecars_df(spark, files):
    return spark.createDataFrame([(B, k, bytearray(v)) for k, v in files.items()], SIDECARS)


# (job_data.txt, url.txt) -> (job_url, job_id); None means the file is absent.
SIDECAR_CASES = [
    (b"u\nid", b"old", "u", "id"),
    (b" u\t\r\n 007 \r\nextra", None, "u", "007"),
    (b"u\n", None, "u", None),
    (b"u\n\n", None, "u", ""),
    (b"\n", b"old", "", None),
    (b"", b"old", "old", None),
    (None, b"old\n", "old\n", None),
    (None, None, None, None),
    (b"\xef\xbb\xbfu\x1c\xc2\xa0\nx\x0bignored", None, "﻿u", ""),
    (b"caf\xe9\n1", b"old", None, None),
    (b"u\r\nid", b"\xff\xfe", "u", "id"),
    (b"", b"\xff", None, None),
]


def test_job_metadata_cases(spark):
    keys, files = [], {}
    for i, (jd, url, _, _) in enumerate(SIDECAR_CASES):
        job = f"job{i:02d}"
        keys.append(f"{ROOT}{job}/photo.jpg")
        if jd is not None:
            files[f"{ROOT}{job}/job_data.txt"] = jd
            keys.append(f"{ROOT}{job}/job_data.txt")
        if url is not None:
            files[f"{ROOT}{job}/url.txt"] = url
            keys.append(f"{ROOT}{job}/url.txt")
    # A stale copy deeper in a job folder must be ignored.
    files[f"{ROOT}job07/Before/job_data.txt"] = b"stale\n9"
    listing = listing_df(spark, keys)
    jobs = listing_src.list_jobs(listing, B, ROOT)
    got = {r.job_number: (r.job_url, r.job_id) for r in manifest.job_metadata(jobs, sidecars_df(spark, files), B, ROOT).collect()}
    want = {f"job{i:02d}": (u, j) for i, (_, _, u, j) in enumerate(SIDECAR_CASES)}
    assert got == want
    for i, (jd, _, u, j) in enumerate(SIDECAR_CASES):
        if jd:
            try:
                lines = jd.decode("utf-8").splitlines()
            except UnicodeDecodeError:
                continue
            assert (lines[0].strip(), lines[1].strip() if len(lines) > 1 else None) == (u, j)
    audit = {r.job_number: r for r in manifest.job_metadata_audit(jobs, sidecars_df(spark, files), B, ROOT).collect()}
    assert audit["job07"].stray_sidecars == 1 and audit["job07"].source == "none"
    assert audit["job09"].source == "undecodable" and audit["job05"].source == "url_txt"
    fails = manifest.job_metadata_failures(jobs, sidecars_df(spark, files), B, ROOT).collect()
    assert {r.job_number for r in fails} == {"job09", "job11"}


def test_jobs_and_objects(spark):
    keys = [
        "root/a/x.jpg",
        "root/a/x.jpg",
        "root/a/sub/deep/y.PNG",
        "root/b/",
        "root/top.jpg",
        "root/C /z.gif",
        "other/a/x.jpg",
        "rootish/a/x.jpg",
    ]
    listing = listing_df(spark, keys).unionByName(listing_df(spark, ["root/zz/q.jpg"], bucket="other-bucket"))
    jobs = sorted((r.job_prefix, r.job_number) for r in listing_src.list_jobs(listing, B, "root").collect())
    assert jobs == [("root/C /", "C "), ("root/a/", "a"), ("root/b/", "b")]
    objs = listing_src.list_objects(listing, B, ROOT).collect()
    assert sorted(r.key for r in objs) == ["root/C /z.gif", "root/a/sub/deep/y.PNG", "root/a/x.jpg", "root/b/"]
    assert {r.etag for r in objs} == {"abc"}
    blank = sorted(r.job_number for r in listing_src.list_jobs(listing, B, "").collect())
    assert blank == ["other", "root", "rootish"]


def test_content_and_image_filters(spark):
    keys = [
        "r/j/a.jpg", "r/j/url.txt", "r/j/old_url_2.txt", "r/j/job_data.txt", "r/j/dir/",
        "r/j/__MACOSX/a.jpg", "r/j/__macosx/b.jpg", "r/j/._c.jpg", "r/j/x._d.jpg",
        "r/j/e.JPEG", "r/j/f.heic", "r/j/g.Jpg", "r/j/h.tif", "r/j/i.bmp", "r/j/k.gif", "r/j/l.webp",
    ]
    objs = listing_src.list_objects(listing_df(spark, keys), B, "r/")
    content = sorted(r.key for r in manifest.drop_non_content(objs).collect())
    # old_url_2.txt does not end with url.txt, so the suffix rule keeps it.
    assert content == sorted([
        "r/j/old_url_2.txt", "r/j/a.jpg", "r/j/__macosx/b.jpg", "r/j/x._d.jpg", "r/j/e.JPEG", "r/j/f.heic",
        "r/j/g.Jpg", "r/j/h.tif", "r/j/i.bmp", "r/j/k.gif", "r/j/l.webp",
    ])
    imgs = sorted(r.key for r in manifest.filter_images(manifest.drop_non_content(objs)).collect())
    assert imgs == sorted(["r/j/a.jpg", "r/j/__macosx/b.jpg", "r/j/x._d.jpg", "r/j/e.JPEG", "r/j/g.Jpg", "r/j/i.bmp", "r/j/k.gif"])


def test_limit_jobs(spark):
    keys = [f"r/j{i}/p.jpg" for i in range(5)] + ["r/empty/"]
    listing = listing_df(spark, keys)
    sc = sidecars_df(spark, {})
    full = manifest.image_manifest(listing, sc, B, "r/")
    assert full.count() == 5
    # Jobs in byte order: empty/, j0/, j1/ ... ; the image-less job counts towards N.
    assert sorted(r.job_number for r in manifest.image_manifest(listing, sc, B, "r/", max_jobs=2).collect()) == ["j0"]
    assert manifest.image_manifest(listing, sc, B, "r/", max_jobs=-1).count() == 0
    assert manifest.image_manifest(listing, sc, B, "r/", max_jobs=0).count() == 5
    counts = {r.job_number: r.images for r in manifest.job_image_counts(listing_src.list_jobs(listing, B, "r/"), full).collect()}
    assert counts[None] == 5 and counts["empty"] == 0
