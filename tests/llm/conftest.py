"""The session of the text operator tests: its Python workers find the package."""

from __future__ import annotations

import pytest

from pallas.llm.common import share_package


@pytest.fixture(autouse=True)
def package_on_workers(request):
    if "spark" in request.fixturenames:
        share_package(request.getfixturevalue("spark"))
