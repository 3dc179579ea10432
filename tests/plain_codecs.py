"""Decoding of stored image bytes into NumPy rasters, and a lossless PNG encoder.

Supported inputs: PNG (all colour types, bit depths 1-16, Adam7 interlacing), BMP
(uncompressed 1/4/8-bit palette, 24-bit and 32-bit), and GIF (first frame). JPEG
needs a native codec: when Pillow is importable on the executors it decodes JPEG
bytes; otherwise they are reported as undecodable. Every failure raises
:class:`DecodeError` with a short message; callers turn it into a failure row.

These run inside executor tasks, one image at a time, on small rasters.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


class DecodeError(ValueError):
    """The bytes are not a decodable image."""


def sniff(data: bytes) -> str:
    if data is None or len(data) == 0:
        return "empty"
    if data[:8] == PNG_SIGNATURE:
        return "png"
    if data[:2] == b"BM":
        return "bmp"
    if data[:6] in (b"GIF87a", b"GIF89a"):
        return "gif"
    if data[:3] == b"\xff\xd8\xff":
        return "jpeg"
    return "unknown"


def decode(data: bytes) -> np.ndarray:
    """Decode to ``uint8`` of shape (h, w) for gray or (h, w, 3) for colour."""
    kind = sniff(data)
    if kind == "empty":
        raise DecodeError("empty object")
    if kind == "png":
        return _decode_png(data)
    if kind == "bmp":
        return _decode_bmp(data)
    if kind == "gif":
        return _decode_gif(data)
    if kind == "jpeg":
        return _decode_jpeg(data)
    raise DecodeError("not an image: unrecognised content")


# ---------------------------------------------------------------- JPEG


def _decode_jpeg(data: bytes) -> np.ndarray:
    try:
        from PIL import Image
    except ImportError:
        raise DecodeError("unsupported image format: JPEG decoding needs Pillow on the executors") from None
    import io

    try:
        with Image.open(io.BytesIO(data)) as im:
            im.load()
            rgb = im.convert("RGB")
    except Exception as exc:
        raise DecodeError(f"corrupt JPEG data: {type(exc).__name__}") from None
    return np.asarray(rgb, dtype=np.uint8).copy()


# ---------------------------------------------------------------- PNG

_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def _decode_png(data: bytes) -> np.ndarray:
    pos = 8
    ihdr = None
    palette = None
    idat = []
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        ctype = data[pos + 4 : pos + 8]
        end = pos + 12 + length
        if end > len(data):
            raise DecodeError("truncated PNG chunk")
        body = data[pos + 8 : pos + 8 + length]
        (crc,) = struct.unpack(">I", data[end - 4 : end])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise DecodeError("broken PNG chunk checksum")
        if ctype == b"IHDR":
            ihdr = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            break
        pos = end
    if ihdr is None or not idat:
        raise DecodeError("truncated PNG: no image data")
    width, height, depth, ctype, _, _, interlace = ihdr
    if ctype not in _CHANNELS or depth not in (1, 2, 4, 8, 16) or width == 0 or height == 0:
        raise DecodeError("unsupported PNG header")
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError(f"corrupt PNG data: {exc}") from None
    if not inflater.eof:
        raise DecodeError("truncated PNG data")
    channels = _CHANNELS[ctype]
    bits_pp = channels * depth
    if interlace:
        samples = np.zeros((height, width, channels), dtype=np.uint16)
        offset = 0
        for x0, y0, dx, dy in _ADAM7:
            pw = (width - x0 + dx - 1) // dx
            ph = (height - y0 + dy - 1) // dy
            if pw == 0 or ph == 0:
                continue
            rowbytes = (pw * bits_pp + 7) // 8
            size = ph * (rowbytes + 1)
            sub = _unfilter(raw[offset : offset + size], ph, rowbytes, bits_pp)
            offset += size
            samples[y0::dy, x0::dx] = _unpack(sub, pw, channels, depth)
    else:
        rowbytes = (width * bits_pp + 7) // 8
        lines = _unfilter(raw, height, rowbytes, bits_pp)
        samples = _unpack(lines, width, channels, depth)
    if depth == 16:
        samples = (samples >> 8).astype(np.uint8)
    elif depth < 8 and ctype == 0:
        samples = (samples * (255 // ((1 << depth) - 1))).astype(np.uint8)
    else:
        samples = samples.astype(np.uint8)
    if ctype == 3:
        if palette is None:
            raise DecodeError("PNG palette missing")
        idx = samples[:, :, 0]
        if idx.max(initial=0) >= len(palette):
            raise DecodeError("PNG palette index out of range")
        return palette[idx]
    if ctype in (0, 4):
        return samples[:, :, 0].copy()
    return samples[:, :, :3].copy()


def _unfilter(raw: bytes, height: int, rowbytes: int, bits_pp: int) -> np.ndarray:
    stride = rowbytes + 1
    if len(raw) < height * stride:
        raise DecodeError("truncated PNG data")
    buf = np.frombuffer(raw, dtype=np.uint8, count=height * stride).reshape(height, stride)
    kinds = buf[:, 0]
    lines = buf[:, 1:].copy()
    bpp = max(1, bits_pp // 8)
    prior = np.zeros(rowbytes, dtype=np.uint8)
    for y in range(height):
        kind = kinds[y]
        line = lines[y]
        if kind == 0:
            pass
        elif kind == 1:
            if rowbytes % bpp == 0:
                line[:] = np.cumsum(line.reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)
            else:
                for i in range(bpp, rowbytes):
                    line[i] = (int(line[i]) + int(line[i - bpp])) & 0xFF
        elif kind == 2:
            line += prior
        elif kind == 3:
            for i in range(rowbytes):
                left = int(line[i - bpp]) if i >= bpp else 0
                line[i] = (int(line[i]) + ((left + int(prior[i])) >> 1)) & 0xFF
        elif kind == 4:
            for i in range(rowbytes):
                a = int(line[i - bpp]) if i >= bpp else 0
                b = int(prior[i])
                c = int(prior[i - bpp]) if i >= bpp else 0
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
                line[i] = (int(line[i]) + pred) & 0xFF
        else:
            raise DecodeError("bad PNG filter type")
        prior = line
    return lines


def _unpack(lines: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    height = lines.shape[0]
    if depth == 8:
        return lines[:, : width * channels].reshape(height, width, channels).astype(np.uint16)
    if depth == 16:
        wide = lines[:, : width * channels * 2].reshape(height, width * channels, 2).astype(np.uint16)
        return ((wide[:, :, 0] << 8) | wide[:, :, 1]).reshape(height, width, channels)
    bits = np.unpackbits(lines, axis=1)
    per = bits[:, : width * depth].reshape(height, width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint16)
    return (per.astype(np.uint16) * weights).sum(axis=2, dtype=np.uint16).reshape(height, width, 1)


# ---------------------------------------------------------------- BMP


def _decode_bmp(data: bytes) -> np.ndarray:
    if len(data) < 26:
        raise DecodeError("truncated BMP header")
    (offset,) = struct.unpack("<I", data[10:14])
    (dib,) = struct.unpack("<I", data[14:18])
    if dib < 40 or len(data) < 14 + 40:
        raise DecodeError("unsupported BMP header")
    width, height, _, bpp, compression = struct.unpack("<iiHHI", data[18:34])
    (colors_used,) = struct.unpack("<I", data[46:50])
    if width <= 0 or height == 0:
        raise DecodeError("bad BMP size")
    top_down = height < 0
    height = abs(height)
    if compression not in (0, 3) or bpp not in (1, 4, 8, 24, 32):
        raise DecodeError("unsupported BMP encoding")
    row = ((bpp * width + 31) // 32) * 4
    need = offset + row * height
    if len(data) < need:
        raise DecodeError("truncated BMP pixel data")
    rows = np.frombuffer(data, dtype=np.uint8, count=row * height, offset=offset).reshape(height, row)
    if not top_down:
        rows = rows[::-1]
    if bpp in (24, 32):
        step = bpp // 8
        px = rows[:, : width * step].reshape(height, width, step)
        rgb = px[:, :, [2, 1, 0]]
        return np.ascontiguousarray(rgb)
    count = colors_used or (1 << bpp)
    pal_start = 14 + dib
    pal = np.frombuffer(data, dtype=np.uint8, count=4 * count, offset=pal_start).reshape(count, 4)
    bits = np.unpackbits(rows, axis=1)[:, : width * bpp].reshape(height, width, bpp)
    weights = (1 << np.arange(bpp - 1, -1, -1)).astype(np.int64)
    idx = (bits.astype(np.int64) * weights).sum(axis=2)
    if idx.max(initial=0) >= count:
        raise DecodeError("BMP palette index out of range")
    return np.ascontiguousarray(pal[idx][:, :, [2, 1, 0]])


# ---------------------------------------------------------------- GIF


def _decode_gif(data: bytes) -> np.ndarray:
    if len(data) < 13:
        raise DecodeError("truncated GIF header")
    sw, sh, flags, bg, _ = struct.unpack("<HHBBB", data[6:13])
    pos = 13
    gct = None
    if flags & 0x80:
        n = 3 * (1 << ((flags & 7) + 1))
        gct = np.frombuffer(data, dtype=np.uint8, count=n, offset=pos).reshape(-1, 3)
        pos += n
    while pos < len(data):
        block = data[pos]
        if block == 0x21:
            pos += 2
            pos = _skip_sub_blocks(data, pos)
        elif block == 0x2C:
            if pos + 10 > len(data):
                raise DecodeError("truncated GIF frame")
            left, top, w, h, fflags = struct.unpack("<HHHHB", data[pos + 1 : pos + 10])
            pos += 10
            table = gct
            if fflags & 0x80:
                n = 3 * (1 << ((fflags & 7) + 1))
                table = np.frombuffer(data, dtype=np.uint8, count=n, offset=pos).reshape(-1, 3)
                pos += n
            if table is None:
                raise DecodeError("GIF without colour table")
            min_code = data[pos]
            pos += 1
            chunks = []
            while True:
                if pos >= len(data):
                    raise DecodeError("truncated GIF data")
                size = data[pos]
                pos += 1
                if size == 0:
                    break
                chunks.append(data[pos : pos + size])
                pos += size
            idx = _lzw_decode(b"".join(chunks), min_code, w * h)
            frame = np.frombuffer(bytes(idx), dtype=np.uint8).reshape(h, w)
            if fflags & 0x40:
                order = list(range(0, h, 8)) + list(range(4, h, 8)) + list(range(2, h, 4)) + list(range(1, h, 2))
                unl = np.empty_like(frame)
                unl[order] = frame
                frame = unl
            if frame.max(initial=0) >= len(table):
                raise DecodeError("GIF colour index out of range")
            canvas_w, canvas_h = max(sw, left + w), max(sh, top + h)
            canvas = np.full((canvas_h, canvas_w), bg if gct is not None and bg < len(table) else 0, np.uint8)
            canvas[top : top + h, left : left + w] = frame
            canvas = canvas[:sh, :sw] if sw and sh else canvas
            return table[canvas]
        elif block == 0x3B:
            break
        else:
            raise DecodeError("corrupt GIF block")
    raise DecodeError("GIF without image")


def _skip_sub_blocks(data: bytes, pos: int) -> int:
    while pos < len(data):
        size = data[pos]
        pos += 1 + size
        if size == 0:
            return pos
    raise DecodeError("truncated GIF extension")


def _lzw_decode(stream: bytes, min_code: int, count: int) -> bytearray:
    clear = 1 << min_code
    stop = clear + 1
    out = bytearray()
    bits = int.from_bytes(stream, "little")
    total = len(stream) * 8
    pos = 0
    size = min_code + 1
    table = [bytes([i]) for i in range(clear)] + [b"", b""]
    prev = None
    while pos + size <= total and len(out) < count:
        code = (bits >> pos) & ((1 << size) - 1)
        pos += size
        if code == clear:
            size = min_code + 1
            table = table[: clear + 2]
            prev = None
            continue
        if code == stop:
            break
        if code < len(table):
            entry = table[code]
            if prev is not None:
                table.append(prev + entry[:1])
        elif prev is not None and code == len(table):
            entry = prev + prev[:1]
            table.append(entry)
        else:
            raise DecodeError("corrupt GIF data")
        out += entry
        prev = entry
        if len(table) == (1 << size) and size < 12:
            size += 1
    if len(out) < count:
        raise DecodeError("truncated GIF data")
    return out[:count]


# ---------------------------------------------------------------- PNG encoding


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def encode_png_gray(pixels: np.ndarray) -> bytes:
    """Encode an (h, w) ``uint8`` raster as an 8-bit gray PNG (lossless)."""
    h, w = pixels.shape
    rows = np.hstack([np.zeros((h, 1), dtype=np.uint8), np.ascontiguousarray(pixels, dtype=np.uint8)])
    header = struct.pack(">IIBBBBB", w, h, 8, 0, 0, 0, 0)
    return PNG_SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(rows.tobytes(), 6)) + _chunk(b"IEND", b"")
