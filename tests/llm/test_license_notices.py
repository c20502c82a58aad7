"""Short notices, the GNU notices and full license texts inside longer documents."""

from cardlife.llm import licenses
from cardlife.llm.license_texts import license_templates
from tests.llm.corpus import documents, prose

GPL = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version."""


def test_notices_inside_documents(spark):
    notices = {
        "MIT": "Licensed under MIT License",
        "GPL-2.0": GPL.format(";", ";", 2),
        "GPL-3.0": GPL.format(":", ",", 3),
        "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007",
    }
    texts = [f"{prose(k, 30)}. {notice}\n{prose(k + 9, 30)}" for k, notice in enumerate(notices.values())]
    found = licenses.find_licenses(documents(spark, list(enumerate(texts))), license_templates()).collect()
    assert {r["license"]: texts[r["doc_id"]][r["start"] : r["end"]] for r in found} == {k: n.rstrip(".") for k, n in notices.items()}
    assert len(found) == len(notices)


def test_versions_repeats_and_short_forms(spark):
    mit = "Released under the MIT License."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: x"
    cases = {
        GPL.format(":", ",", 2.1).replace("program", "library").replace("General", "Lesser General"): ["LGPL-2.1"],
        "Licensed under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "Licensed under the Mozilla Public License, Version 1.1": ["MPL-1.1"],
        "This work is licensed under the GNU General Public License, version 1.": ["GPL-1.0"],
        GPL.format(":", ",", 1): ["GPL-1.0"],
        bsd: ["BSD"],
        f"{mit} {mit} {mit}": ["MIT"] * 3,
        "# License: MIT": ["MIT"],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "It is distributed under the MIT license": ["MIT"],
        "licensed under a Creative Commons Attribution 4.0 International License": ["CC-BY-4.0"],
        "a license to drive in 2.0 seconds": [],
    }
    texts = [f"{prose(k, 30)}.\n{notice}\n{prose(k + 9, 30)}" for k, notice in enumerate(cases)]
    found = licenses.find_licenses(documents(spark, list(enumerate(texts))), license_templates()).collect()
    got = {notice: sorted(r["license"] for r in found if r["doc_id"] == k) for k, notice in enumerate(cases)}
    assert got == cases
