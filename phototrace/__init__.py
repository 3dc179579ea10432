"""phototrace: fingerprint large image collections and find near-duplicates with Spark.

The package catalogues images held in an object store together with the metadata of
the folder ("job") they belong to, computes perceptual hashes of every image and of
its flipped, rotated, zoomed and re-toned variants, keeps that index current by
hashing only new or changed objects, matches images with a Hamming-distance join,
and maintains a table of expiring signed download links.

Every operator is a function from DataFrames to a DataFrame. Relational work stays
in Catalyst (joins, aggregations, windows); only pixel kernels and URL signing run
as Arrow-batched Python inside executor tasks.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
