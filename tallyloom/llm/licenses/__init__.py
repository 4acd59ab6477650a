"""Standard texts of common licenses, each in a file named after its SPDX identifier."""

from __future__ import annotations

from importlib import resources


def license_texts() -> dict[str, str]:
    """``{SPDX identifier: full text with its usual header}``."""
    folder = resources.files(__package__)
    return {entry.name[:-4]: entry.read_text("utf-8")
            for entry in sorted(folder.iterdir(), key=lambda e: e.name)
            if entry.name.endswith(".txt")}
