"""A plain-Python reading of landing CSV lines, field by field, used to check the Spark parser."""

from __future__ import annotations

BOM = "﻿"


def parse_line(line: str):
    """Return (fields, None) for a well-formed line or (None, 'bad_quote')."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None, "bad_quote"
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append(("q", "".join(buf)))
            if i < n and line[i] != ",":
                return None, "bad_quote"
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None, "bad_quote"
                j += 1
            fields.append(("u", line[i:j]))
            i = j
        if i >= n:
            return fields, None
        i += 1  # the comma


def read_files(rows):
    """rows: (file_name, line_no, line). Returns headers, good records and malformed lines."""
    by_file = {}
    for f, no, line in rows:
        by_file.setdefault(f, []).append((no, line))
    headers, good, bad = {}, [], []
    for f, lines in by_file.items():
        lines.sort()
        head = dict(lines).get(1)
        if head is None:
            continue
        names = head[len(BOM):].split(",") if head.startswith(BOM) else head.split(",")
        headers[f] = (head.startswith(BOM), names)
        for no, line in lines:
            if no == 1 or line == "":
                continue
            fields, reason = parse_line(line)
            if reason:
                bad.append((f, no, line, reason, None))
            elif len(fields) != len(names):
                bad.append((f, no, line, "field_count", len(fields)))
            else:
                values = [v if v != "" else None for _, v in fields]
                good.append((f, no, dict(zip(names, values))))
    return headers, good, bad
