"""The library and its tests stand alone: they import nothing from the entry-point scaffolding."""

import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def test_library_and_tests_do_not_import_scaffolding():
    offenders = []
    for folder in ("leadflow", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            text = path.read_text(encoding="utf-8")
            if any(m in text for m in ("import _" + "checks", "from _" + "checks", "import __spark_" + "entry__")):
                offenders.append(str(path.relative_to(ROOT)))
    assert offenders == []
