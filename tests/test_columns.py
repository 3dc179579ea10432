"""Every job returns exactly its documented columns, in order."""

from __future__ import annotations

import pytest

from phototrace import catalog
from phototrace.streaming import updates

INDEX_TEXT = [
    "image_name", "job_number", "job_id", "job_url", "b_0_9_hash", "b_1_1_hash", "c_0_9_hash", "c_1_1_hash",
    "h_flip_hash", "original_hash", "rot_m5_hash", "rot_5_hash", "v_flip_hash", "zoom_10_hash", "line_no",
]
BASIC_INDEX = ["image_name", "job_number", "job_id", "job_url", "h_flip_hash", "original_hash", "v_flip_hash"]
ADVANCED_INDEX = INDEX_TEXT[:-1]
MANIFEST = ["bucket", "key", "etag", "size", "last_modified", "job_number", "job_url", "job_id"]
MATCHES = ["test_filepath", "test_filename", "db_filepath", "db_filename", "test_hash_key", "db_hash_key", "match_level", "distance", "similarity"]
LINKS = ["image_name", "presigned_url", "generated_at", "expires_at"]
RASTERS = ["image_name", "variant", "width", "height", "pixels"]

EXPECTED = {
    "brightness_variants": RASTERS,
    "contrast_variants": RASTERS,
    "flip_variants": RASTERS,
    "rotate_variants": RASTERS,
    "zoom_variants": RASTERS,
    "recompress_variants": RASTERS,
    "normalize_images": ["image_name", "width", "height", "pixels"],
    "phash_images": ["image_name", "original_hash", "h_flip_hash", "v_flip_hash"],
    "ahash_images": ["filename", "filepath", "original_hash", "h_flip_hash", "v_flip_hash"],
    "export_variants": ["image_name", "variant", "png", "pixels_back"],
    "sign_links": LINKS,
    "index_near_duplicates": ["image_a", "image_b", "hash_key_a", "hash_key_b", "distance"],
    "cross_job_duplicates": ["image_a", "job_a", "image_b", "job_b", "distance"],
    "duplicate_clusters": ["image_name", "cluster_id", "cluster_size"],
    "build_hash_index": BASIC_INDEX,
    "build_hash_index_advanced": ADVANCED_INDEX,
    "rebuild_hash_index": BASIC_INDEX,
    "resume_hash_index": BASIC_INDEX,
    "refresh_links": LINKS,
    "run_index_and_links": LINKS,
    "convert_index_to_csv": INDEX_TEXT,
    "compact_hash_index": INDEX_TEXT,
    "sorted_export": INDEX_TEXT,
    "read_index": INDEX_TEXT,
    "write_table": ["image_name", "presigned_url", "generated_at", "expires_at"],
    "job_metadata": ["job_number", "job_url", "job_id"],
    "image_manifest": MANIFEST,
    "limit_jobs": MANIFEST,
    "changed_objects": ["key", "etag", "job_number"],
    "processed_objects": ["key", "etag"],
    "links_due": ["image_name", "reason"],
    "hamming_join": MATCHES,
    "exact_hash_join": MATCHES,
    "job_image_counts": ["job_number", "images"],
    "run_summary": ["discovered", "todo", "succeeded", "failed", "written", "duplicates_removed", "links_renewed"],
    "keep_latest": LINKS,
    "merge_links": LINKS,
    "carry_over_links": LINKS,
    "best_match_per_probe": ["test_filepath", "db_filepath", "distance"],
    "exact_duplicate_groups": ["hash", "images", "image_names"],
    "same_bytes_objects": ["etag", "objects", "total_size", "keys"],
    "hot_hash_values": ["rank", "hash", "images"],
    "job_duplicate_report": ["job_number", "images", "duplicated"],
    "failure_report": ["image_name", "job_number", "attempts", "errors"],
    "link_status_report": ["status", "keys"],
    "mixed_recipe_rows": ["job_number", "recipe", "rows"],
    "job_metadata_audit": ["job_number", "source", "no_url", "no_id", "stray_sidecars"],
    "seen_state_io": ["key", "etag"],
    "upsert_seen": ["key", "etag"],
    "link_state_io": ["key", "url", "generated_at", "expires_at"],
    "upsert_link_state": ["key", "url", "generated_at", "expires_at"],
    "drop_non_content": ["key", "job_number"],
    "filter_images": ["key", "job_number"],
    "with_job_number": ["image_name", "job_number"],
    "parse_job_data": ["job_number", "job_url", "job_id"],
    "index_keys": ["image_name"],
    "unpivot_hashes": ["image_name", "line_no", "hash_key", "hash"],
    "score_matches": ["image_name", "line_no", "distance", "similarity", "match_level"],
    "list_jobs": ["job_prefix", "job_number"],
    "list_objects": ["job_number", "key", "etag", "size", "last_modified"],
    "read_sidecars": ["key", "text", "valid"],
    "fetch_content": ["image_name", "job_number", "content", "error"],
    "stat_objects": ["image_name", "exists", "etag", "size", "last_modified"],
    "scan_image_dir": ["filename", "filepath"],
    "append_table": ["image_name", "job_number", "error"],
    "route_failures": ["image_name", "job_number", "error"],
    "approx_near_duplicate_pairs": ["image_a", "image_b", "distance"],
    "approx_distinct_images_per_job": ["job_number", "distinct_hashes"],
    "stream_changed_objects": ["key", "etag", "job_number"],
    "stream_index_updates": BASIC_INDEX,
    "stream_link_refresh": LINKS,
    "stale_index_rows": ["image_name", "line_no", "status"],
    "validate_index": ["line_no", "image_name", "problems"],
    "match_image_folder": MATCHES,
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_columns(spark, sf0001, name):
    job = getattr(catalog, name, None) or getattr(updates, name)
    assert job(spark, sf0001).columns == EXPECTED[name]
