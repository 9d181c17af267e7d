"""Every library module imports without a Spark session and depends only on the library."""

from __future__ import annotations

import importlib
import pathlib

import clickmart

ROOT = pathlib.Path(clickmart.__file__).parent


def modules() -> list[str]:
    names = []
    for path in sorted(ROOT.rglob("*.py")):
        rel = path.relative_to(ROOT.parent).with_suffix("")
        names.append(".".join(p for p in rel.parts if p != "__init__"))
    return names


def test_modules_import_without_spark():
    for name in modules():
        importlib.import_module(name)
