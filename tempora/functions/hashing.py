"""Content hashes that identify a row by its values.

Two encodings are offered:

* ``"pipe"``: the fields as text joined by ``|``, hashed with MD5. Compatible
  with loaders that key rows this way, but NULL in any field gives a NULL hash,
  and moving a ``|`` from the end of one field to the start of the next keeps
  the hash.
* ``"json"``: the fields as a JSON object with NULLs written out and
  timestamps to the microsecond, so equal hashes mean equal fields (NULL equal
  only to NULL). Used with SHA-256 by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def content_hash(
    cols: Sequence[str],
    algorithm: str = "md5",
    encoding: str = "pipe",
) -> Column:
    """Hex digest of the named columns, in the given order.

    ``algorithm`` is ``"md5"``, ``"sha256"`` or ``"sha512"``; ``encoding`` is
    ``"pipe"`` or ``"json"`` (see the module notes).
    """
    if encoding == "pipe":
        parts: list[Column] = []
        for i, c in enumerate(cols):
            if i:
                parts.append(F.lit("|"))
            parts.append(F.col(c).cast("string"))
        text = F.concat(*parts)
    elif encoding == "json":
        text = F.to_json(F.struct(*[F.col(c) for c in cols]), _JSON_OPTIONS)
    else:
        raise ValueError(f"unknown encoding {encoding!r}")
    if algorithm == "md5":
        return F.md5(text)
    if algorithm == "sha256":
        return F.sha2(text, 256)
    if algorithm == "sha512":
        return F.sha2(text, 512)
    raise ValueError(f"unknown algorithm {algorithm!r}")
