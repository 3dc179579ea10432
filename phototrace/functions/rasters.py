"""Image bytes to NumPy rasters by the JVM's own decoders, and a lossless PNG encoder.

``DecodeImage.java`` wraps ImageIO, which reads PNG, JPEG, BMP and GIF, as a function on binary
columns. It is compiled once per application by the JDK that the driver runs on.
"""

from __future__ import annotations

import struct
import subprocess
import tempfile
import zipfile
import zlib
from pathlib import Path

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from phototrace.session import store_file

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
CLASS = "phototrace.DecodeImage"

_ADDED: set[str] = set()


class DecodeError(ValueError):
    """The bytes are not a decodable image."""


def _compiled(spark: SparkSession) -> bytes:
    """A jar with the decoder's class."""
    java = spark.sparkContext._jvm.java.lang.System.getProperty
    compiler = Path(java("java.home"), "bin", "javac")
    if not compiler.exists():
        raise RuntimeError("decoding images needs a JDK on the driver, not only a Java runtime")
    with tempfile.TemporaryDirectory() as folder:
        source = Path(__file__).with_name("DecodeImage.java")
        subprocess.run([compiler, "-nowarn", "-cp", java("java.class.path"), "-d", folder, source], check=True)
        jar = Path(folder, "decoder.jar")
        with zipfile.ZipFile(jar, "w") as packed:
            for compiled in Path(folder).rglob("*.class"):
                packed.write(compiled, str(compiled.relative_to(folder)))
        return jar.read_bytes()


def decoded(spark: SparkSession, content: Column, size: tuple[int, int] | None = None) -> Column:
    """The raster of an encoded image, or the reason why there is none; see :func:`raster`.

    Images of more pixels than ``size`` (width, height) are resized to it (bicubic) before they leave the JVM.
    """
    application = spark.sparkContext.applicationId
    if application not in _ADDED:
        jar = store_file(spark, "decoder.jar", _compiled(spark))
        spark.sql(f"ADD JAR '{jar}'")
        _ADDED.add(application)
    spark.udf.registerJavaFunction("decode_image", CLASS, BinaryType())
    return F.call_function("decode_image", content, *[F.lit(side) for side in size or (0, 0)])


def raster(decoded_bytes: bytes) -> np.ndarray:
    """``uint8`` samples: (h, w) where red, green and blue are equal everywhere, else (h, w, 3).

    Raises :class:`DecodeError` where the content was no image.
    """
    if not decoded_bytes[0]:
        raise DecodeError(decoded_bytes[1:].decode("utf-8"))
    channels, width, height = struct.unpack_from(">BII", decoded_bytes)
    samples = np.frombuffer(decoded_bytes, np.uint8, offset=9)
    return samples.reshape((height, width) if channels == 1 else (height, width, 3))


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def encode_png_gray(pixels: np.ndarray) -> bytes:
    """Encode an (h, w) ``uint8`` raster as an 8-bit gray PNG (lossless)."""
    h, w = pixels.shape
    rows = np.hstack([np.zeros((h, 1), dtype=np.uint8), np.ascontiguousarray(pixels, dtype=np.uint8)])
    header = struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0)
    return PNG_SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(rows.tobytes(), 6)) + _chunk(b"IEND", b"")
