"""Archives and token files by round trip; URL rules and license digests by plain rules."""

import base64
import hashlib
import io
import re
import textwrap
import zipfile
import zlib

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm import licenses, token_files, url_filter, warc
from tillroll.llm.storage import small_table
from tillroll.llm.tokens import default_tokenizer, text_encoder


def test_archives_give_back_every_page(spark, scratch):
    html = [None, "", "<p>a</p>", "<p>é\r\n\r\n</p>", "<p>a</p>", "x" * 300_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://e.org/ü {i}" if i else None, h, "clash") for i, h in enumerate(html)], "page_id long, url string, html string, sha1 string")
    folder = f"{scratch.root}/steps/archives"
    packages = scratch.keep(warc.write_packages(pages.repartition(2), folder, scratch, min_revisit_bytes=1, package_bytes=500), "packages")
    assert packages.count() > 2
    found = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_records(warc.locate_records(packages, folder), folder).collect()}
    assert sorted(found) == list(range(len(html)))
    for i, text in enumerate(html):
        payload, row = (text or "").encode(), found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert row.refers_to == ("urn:page:6" if i in (2, 4) else None)
        assert row.payload == (None if i in (2, 4) else payload)
    some = warc.locate_records(packages, folder).where("record_id = 'urn:page:5'")
    assert len(warc.read_records(some, folder).first().payload) == 300_000
    assert warc.write_packages(pages.limit(0), folder, scratch.__class__(spark, "tests")).count() == 0


def test_zip_directory_with_wide_fields_and_a_comment():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", allowZip64=True) as package:
        with package.open("a", "w", force_zip64=True) as member:
            member.write(b"first")
        package.writestr("b/c", b"second")
        package.comment = b"made up for this test"
    directory = warc.ZipDirectory(data)
    assert (directory.read("a"), directory.read("b/c")) == (b"first", b"second")


def test_token_files_give_back_every_document(spark, odd_documents, scratch):
    folder = f"{scratch.root}/steps/files"
    manifest = scratch.keep(token_files.write_token_files(odd_documents, folder, block_ids=512), "manifest")
    rows = token_files.read_token_files(manifest, folder).orderBy("start").collect()
    encoder = text_encoder(default_tokenizer())
    want = {}
    for r in odd_documents.collect():
        ids = [*np.frombuffer(encoder.encode(r.text), encoder.dtype).tolist(), 0]
        want.setdefault(r.doc_id, set()).add((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in odd_documents.collect())
    assert all((r.n_tokens, r.ids_crc32) in want[r.doc_id] for r in rows)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]


def test_ids_equal_those_of_the_library(odd_documents):
    texts = [r.text or "" for r in odd_documents.collect()]
    texts += ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>", "<|endoftext", " two  spaces ", "line\nbreak, and. stops", "tab\t end\n"]
    encoder, library = text_encoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text in texts:
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == library.encode(text, add_special_tokens=False).ids


def test_shared_folder_has_a_scheme(scratch):
    assert scratch.root.startswith("file:/")


def test_url_on_most_pages_is_split(spark, split_hot_keys):
    pages = spark.range(0, 200_000, 1, 8).selectExpr("id as page_id", "if(id % 10 < 9, null, concat('http://e.org/', id)) as url")
    judged = url_filter.judge_urls(pages)
    assert judged.where("verdict = 'allow'").count() == 200_000
    split_hot_keys(judged)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_rules_equal_a_search_of_all_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("b.example.org", "/e", "block"), ("", "/never", "block")]
    urls = [None, "", "no scheme", "http://EXAMPLE.org/es/1?q#f", "http://a.example.org/es", "https://b.example.org/es/", "http://notexample.org/es/", "x://com", "http://org", "http://org/#/es/", "a://b://org/x", "http://c.b.example.org/e/" + "y" * 5000]
    table = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: r for r in url_filter.judge_urls(table, small_table(spark, ("rule_host", "rule_path", "verdict"), rules)).collect()}
    assert len(found) == len(urls)
    for row in found.values():
        fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules if h and (row.host == h or row.host.endswith("." + h)) and row.path.startswith(p)]
        assert (row.rule, row.verdict) == (max(fits)[2:] if fits else (None, "allow"))
    assert (found[3].host, found[3].path) == ("example.org", "/es/1") and (found[10].host, found[10].path) == ("b:", "//org/x")


def test_license_texts_match_in_any_spelling(spark):
    known = licenses.known_digests(spark, {"Made-up-1": "Copyright (c) 2001 A\n\nThe licence permits this software,\nwhilst it lasts."}, {"MIT": ("Licensed under the MIT License.",)})
    texts = ["COPYRIGHT (C) 1999 Somebody Else\nThe license permits this\nsoftware while it lasts", "Prose.\nlicensed under the MIT license\nMore.", "A license that nobody knows.", None, ""]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, license_id string")
    found = {r.doc_id: (r.license_id, r.notices) for r in licenses.scan_licenses(docs, known).collect()}
    assert found == {0: ("Made-up-1", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, [])}


def test_long_licenses_are_known_as_whole_texts(spark):
    names = ["Apache-2.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0"]
    texts = licenses.known_texts()
    # Without the advice on how to apply the license, as many copies have it.
    short = {name: texts[name].split("END OF TERMS AND CONDITIONS")[0] for name in names}
    docs = spark.createDataFrame([(i, form[name].upper()) for i, (form, name) in enumerate((f, n) for f in (texts, short) for n in names)], "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(found))] == names * 2


def test_common_copies_of_a_license_match(spark):
    """The copyright holders are made up for this test."""
    texts = licenses.known_texts()
    mit, bsd, apache = (texts[name].partition(first) for name, first in (("MIT", "Permission is"), ("BSD-3-Clause", "Redistribution and"), ("Apache-2.0", "TERMS AND")))
    mit, bsd, apache = ("".join(parts[1:]) for parts in (mit, bsd, apache))
    copies = [
        ("MIT", mit),
        ("MIT", "The MIT License (MIT)\n\nCopyright © 2001 Jane Doe\n\n" + mit),
        ("MIT", "Copyright Jane Doe\n\n" + mit),
        ("BSD-3-Clause", "Copyright (c) 2001, Jane Doe\nAll rights reserved.\n\n" + bsd),
        ("BSD-3-Clause", "© 2001 Jane Doe\n\n" + re.sub(r"(?m)^\d\.", "*", bsd)),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2001 Jane Doe")),
        ("GPL-2.0", re.sub(r"51 Franklin Street, Fifth Floor,(\s+)Boston, MA\s+02110-1301,?\s+USA", r"59 Temple Place, Suite 330,\1Boston, MA 02111-1307 USA", texts["GPL-2.0"])),
    ]
    # Any length of line, except for the lines of copyright holders.
    for name, text in texts.items():
        blocks = re.split(r"\n\s*\n", text.partition(licenses.END_OF_TERMS)[0])
        for width in (50, 72, 100):
            copies.append((name, "\n\n".join(b if re.search(r"(?i)copyright \(c\)|version \d", b) else textwrap.fill(b, width) for b in blocks)))
    docs = spark.createDataFrame(list(enumerate(text for _, text in copies)), "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in licenses.scan_licenses(docs).collect()}
    assert [(i, name, found[i]) for i, (name, _) in enumerate(copies) if found[i] != name] == []
    digests = [r.known_digest for r in licenses.known_digests(spark).collect()]
    assert len(digests) == len(set(digests)) and hashlib.sha256().hexdigest() not in digests


def test_headers_of_any_form_are_no_part_of_a_license(spark):
    """The works and their copyright holders are made up for this test."""
    texts = licenses.known_texts()
    terms = {"MIT": "Permission is", "BSD-3-Clause": "Redistribution and", "BSD-2-Clause": "Redistribution and", "ISC": "Permission to"}
    heads = [
        "MIT License\n\nCopyright (c) 2001 Jane Doe\n\n",
        "Copyright (c) 2001 Jane Doe and the other\n  people who wrote Teapot\n\n",
        "Portions Copyright (c) 2001 Jane Doe\nPortions Copyright (c) 2002 John Doe\n\n",
        "Teapot, a library for kettles\n\nCopyright 2001 Jane Doe. All rights reserved.\n\n",
    ]
    copies = [(name, head + "".join(texts[name].partition(first)[1:])) for name, first in terms.items() for head in heads]
    copies += [(name, " ".join(text.split())) for name, text in copies]
    # A text that goes on about something else before or after the terms is no copy of the license.
    copies += [(None, "word " * 80 + copies[0][1]), (None, copies[0][1] + "\nMore prose.")]
    docs = spark.createDataFrame(list(enumerate(text for _, text in copies)), "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in licenses.scan_licenses(docs).collect()}
    assert [(i, name, found[i]) for i, (name, _) in enumerate(copies) if found[i] != name] == []


def test_licenses_of_repeated_long_and_no_rows(spark):
    mit = licenses.known_texts()["MIT"]
    # Made-up texts; the long one names a license in its last line.
    rows = [(1, mit), (1, mit), (2, "Prose without end. " * 200_000 + "\nLicensed under the MIT License.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.license_id, r.notices) for r in licenses.scan_licenses(docs).collect()) == [(1, "MIT", []), (1, "MIT", []), (2, None, ["MIT"])]
    assert licenses.scan_licenses(docs.limit(0)).isEmpty()


def test_standard_headers_are_notices(spark):
    headers = {
        "Apache-2.0": '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.',
        "LGPL-2.1": " * This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n"
        " * version 2.1 of the License, or (at your option) any later version.\n *\n * More.",
        "GPL-3.0": "Prose.\n\nThis program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n\nMore.",
        "LicenseRef-All-Rights-Reserved": "Prose.\nAll rights reserved.\nMore.",
    }
    docs = spark.createDataFrame(list(enumerate("/*\n * Prose.\n *\n" + text for text in headers.values())), "doc_id long, text string")
    found = {r.doc_id: (r.license_id, r.notices) for r in licenses.scan_licenses(docs).collect()}
    assert found == {i: (None, [name]) for i, name in enumerate(headers)}
