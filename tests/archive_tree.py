"""A made-up archive tree for the tests: nested folders, a corrupt file, a
missing member, an empty member, a short record, an extra member, CRLF line
ends and an empty line.  Rows are the invented golden rows."""

from __future__ import annotations

import io
import os
import zipfile

from punctual.schema import RAW_POSITIONS

from golden import GOLDEN_ROWS


def fmt(value) -> str:
    if value is None:
        return ""
    if isinstance(value, float):
        return f"{value:.2f}"
    if isinstance(value, int):
        return f"{value:04d}"
    return str(value)


def wide_record(row) -> str:
    fields = [f"x{i}" for i in range(46)]
    fields[12] = '"Champaign, IL"'
    fields[13] = '"a ""quoted"" word"'
    for position, value in zip(RAW_POSITIONS, row):
        fields[position] = fmt(value)
    return ",".join(fields)


HEADER = ",".join(f"h{i}" for i in range(46))


def zip_bytes(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def member_text(rows) -> str:
    return "\n".join([HEADER] + [wide_record(r) for r in rows]) + "\n"


def build_tree(root: str, only=None) -> dict[str, bytes]:
    """Write the made-up archive tree below `root` (all files, or those
    whose relative path is in `only`); returns every file's content."""
    files = {
        "2008/m01.zip": zip_bytes({"m01.csv": member_text(GOLDEN_ROWS[:7]).replace("\n", "\r\n"), "readme.html": "<p>x</p>"}),
        "2008/late/m02.zip": zip_bytes({"m02.csv": member_text(GOLDEN_ROWS[7:]).replace("\n", "\n\n", 1)}),
        "2008/m03.zip": b"PK\x03\x04 this is not really a zip archive",
        "2008/m04.zip": zip_bytes({"other.csv": member_text(GOLDEN_ROWS[:2])}),
        "2008/m05.zip": zip_bytes({"m05.csv": HEADER + "\n"}),
        "2008/m06.zip": zip_bytes({"m06.csv": HEADER + "\n" + ",".join("abcdefghij") + "\n"}),
        "notes.txt": b"plain text, not an archive\n",
    }
    for rel, content in files.items():
        if only is not None and rel not in only:
            continue
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content)
    return files
