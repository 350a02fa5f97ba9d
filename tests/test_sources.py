"""Source readers against plain-Python readings of the same stored inputs."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from html.parser import HTMLParser

import pytest


class _Rows(HTMLParser):
    """Collects keyed table rows and anchors with their text, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.links, self._row, self._cell, self._link = [], [], None, None, None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "tr" and "data-tt-id" in a:
            self._row = {"key": int(a["data-tt-id"]), "th": None, "td": None}
        elif tag in ("th", "td") and self._row is not None and self._row[tag] is None:
            self._cell = tag
            self._row[tag] = ""
        elif tag == "a" and "href" in a:
            self._link = {"href": a["href"], "text": ""}

    def handle_endtag(self, tag):
        if tag == "tr" and self._row is not None:
            self.rows.append(self._row)
            self._row = None
        elif tag in ("th", "td"):
            self._cell = None
        elif tag == "a" and self._link is not None:
            self.links.append(self._link)
            self._link = None

    def handle_data(self, data):
        if self._row is not None and self._cell:
            self._row[self._cell] += data
        if self._link is not None:
            self._link["text"] += data


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_archive_line_checks():
    from burdenkit.sources.archives import _check

    # Field values made up for the test.
    good = ["2011", "2011"] + ["x"] * 9 + ["17.0"] + ["", ""] + ["13.4", "20.6"] + [""] * 8 + ["103"] + ["x"] * 9
    assert _check(good) is None
    assert _check(good[:-1]) is not None
    assert _check(["20O5"] + good[1:]) is not None
    assert _check(["99999999999"] + good[1:]) is not None
    assert _check(good[:11] + ["1.2.3"] + good[12:]) is not None
