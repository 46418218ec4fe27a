"""Test the archive, HTML and sequence jobs against reference implementations using standard library parsers."""

import contextlib
import io
import re
import tarfile
import unicodedata
import zipfile
from html.parser import HTMLParser
from itertools import combinations

from millwright.plans import genomes, landing, texts
from millwright.plans.genomes_sql import FASTA_RECORDS
from millwright.sources.stored import JobOutput
from tests.brute_force import longest_common_subsequence
from tests.support import assert_same_rows


class ParsedPage(HTMLParser):
    """Parse an HTML page into text, links and non-nested tables."""

    def __init__(self, source: str):
        super().__init__()
        self.text = ""
        self.links = []
        self.tables = []
        self.link = None
        self.cell = None
        self.feed(source)
        self.close()

    def handle_starttag(self, tag, attrs):
        self._add(" ", in_cell=False)
        if tag == "a" and "href" in dict(attrs):
            self.link = {"href": dict(attrs)["href"], "text": ""}
            self.links.append(self.link)
            (self.cell or {}).setdefault("href", self.link["href"])
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append((dict(attrs).get("class", ""), []))
        elif tag in ("td", "th"):
            self.cell = {"tag": tag, "text": ""}
            self.tables[-1][-1][1].append(self.cell)

    def handle_endtag(self, tag):
        self._add(" ", in_cell=False)
        self.link = None if tag == "a" else self.link
        self.cell = None if tag in ("td", "th") else self.cell

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self._add(data, in_cell=True)

    def _add(self, data: str, in_cell: bool):
        self.text += data
        for element in filter(None, [self.link, in_cell and self.cell]):
            element["text"] += data


def _normalize_whitespace(text: str) -> str:
    return re.sub(r"(?a)\s+", " ", text).strip(" ")


def _load_roster_pages(db) -> list[tuple[int, ParsedPage]]:
    query = "SELECT file_id, body FROM landed_files WHERE folder = 'rosters' ORDER BY fetched_ts, file_id"
    return [
        (file_id, ParsedPage(body or "")) for file_id, body in db.sql(query).fetchall()
    ]


def test_page_text_and_links(run, db):
    expected = []
    for page_id, source in db.sql("SELECT page_id, html FROM pages").fetchall():
        page = ParsedPage(source or "")
        expected.append(
            (
                page_id,
                source and _normalize_whitespace(page.text),
                [link["href"] for link in page.links],
                [_normalize_whitespace(link["text"]) for link in page.links],
            )
        )
    assert_same_rows(run(texts.page_text_and_links), expected)


def test_html_table_cells(run, db):
    expected = []
    for file_id, page in _load_roster_pages(db):
        for table_no, rows in enumerate(page.tables, start=1):
            headers = {
                i: cell["text"]
                for i, cell in enumerate(rows[0][1], start=1)
                if cell["tag"] == "th"
            }
            for row_no, (_, cells) in enumerate(rows, start=1):
                expected += [
                    (
                        file_id,
                        table_no,
                        row_no,
                        i,
                        headers.get(i),
                        " ".join(cell["text"].split()),
                    )
                    for i, cell in enumerate(cells, start=1)
                ]
    assert_same_rows(run(texts.html_table_cells), expected)


def test_roster_stats_load(run, db):
    expected = {}
    for file_id, page in _load_roster_pages(db):
        for cells in (
            cells
            for rows in page.tables
            for row_class, cells in rows
            if "player" in row_class
        ):
            with contextlib.suppress(ValueError, KeyError):
                name, season, team, games, shots, points = (
                    cell["text"].strip() for cell in cells
                )
                made, attempted = map(float, shots.split("-"))
                key = int(re.search(r"/id/(\d+)", cells[0]["href"])[1]), season, team
                expected.setdefault(
                    key,
                    (*key, name, int(games), made, attempted, float(points), file_id),
                )
    assert_same_rows(run(landing.roster_stats_load), expected.values())


def _extract_text_members(content: bytes) -> list[bytes] | None:
    with contextlib.suppress(zipfile.BadZipFile), zipfile.ZipFile(
        io.BytesIO(content)
    ) as archive:
        return [
            archive.read(name) for name in archive.namelist() if name.endswith(".txt")
        ]
    with contextlib.suppress(tarfile.TarError, EOFError), tarfile.open(
        fileobj=io.BytesIO(content)
    ) as archive:
        return [
            archive.extractfile(name).read()
            for name in archive.getnames()
            if name.endswith(".txt")
        ]
    return None


def test_serious_complaints_export(spark, run, db, tmp_path):
    archives = {
        file_id: _extract_text_members(blob)
        for file_id, blob in db.sql(
            "SELECT file_id, packed FROM landed_files WHERE folder = 'complaints'"
        ).fetchall()
    }
    records = [
        (file_id, *line.decode("latin-1").split("\t"))
        for file_id, members in archives.items()
        for member in members or []
        for line in member.splitlines()
        if line
    ]
    expected = []
    for f in (fields for fields in records if len(fields) == 50):
        injured, deaths = (int(value) if value.isdigit() else 0 for value in f[10:12])
        if (
            f[4] == "QUORVANE"
            and f[8] >= "201603"
            and (injured or deaths or "Y" in (f[7], f[9], f[22], f[48], f[49]))
        ):
            expected.append(
                (
                    f[0],
                    *[f[i] or None for i in (1, 5, 6, 8)],
                    injured,
                    deaths,
                    f[20] or None,
                )
            )
    assert_same_rows(run(landing.serious_complaints_export, output=tmp_path), expected)
    error_counts = list(archives.values()).count(None), sum(
        len(fields) != 50 for fields in records
    )
    assert_same_rows(JobOutput(spark, tmp_path).read("load_report"), [error_counts])
    assert all(
        path.read_text().startswith("file_id,cmplid,")
        for path in tmp_path.glob("serious_complaints/*/*.csv")
    )


def test_complaint_export_from_archive_folder_matches_table_input(run, db, tmp_path):
    for file_id, blob in db.sql(
        "SELECT file_id, packed FROM landed_files WHERE folder = 'complaints'"
    ).fetchall():
        (tmp_path / f"archive-{file_id}").write_bytes(blob or b"")
    from_folder = run(landing.serious_complaints_export, archive_folder=str(tmp_path))
    assert_same_rows(
        from_folder.iloc[:, 1:], run(landing.serious_complaints_export).iloc[:, 1:]
    )


def test_normalize_reviews(run, db):
    def normalize(text: str) -> str:
        text = unicodedata.normalize(
            "NFKD", re.sub("<[^>]*>", " ", text).replace("&amp;", "&")
        )
        text = "".join(filter(str.isascii, text)).lower()
        for contraction, expansion in texts.CONTRACTIONS.items():
            text = text.replace(contraction, expansion)
        words = [
            texts.WORD_FORMS.get(word, word)
            for word in re.sub(r"[^a-z\s]", "", re.sub("[.!(){}]", " ", text)).split()
        ]
        return " ".join(word for word in words if word not in texts.FUNCTION_WORDS)

    reviews = db.sql("SELECT review_id, text FROM reviews").fetchall()
    assert_same_rows(
        run(texts.normalize_reviews),
        [(review_id, text and normalize(text)) for review_id, text in reviews],
    )


def test_sequence_pair_scores(run, db):
    expected = []
    for file_id, records in (
        db.sql(f"FROM {FASTA_RECORDS} ORDER BY seq_no").df().groupby("file_id")
    ):
        for (i, a), (j, b) in combinations(zip(records.seq_no, records.s), 2):
            lcs_length = longest_common_subsequence(a, b)
            expected.append(
                (
                    file_id,
                    i,
                    j,
                    sum(x != y for x, y in zip(a, b)),
                    lcs_length,
                    100 * lcs_length / len(a) if a else None,
                )
            )
    assert_same_rows(run(genomes.sequence_pair_scores), expected)


def test_page_headlines(run, db):
    pages = db.sql("SELECT page_id, html FROM pages WHERE html IS NOT NULL").fetchall()
    headlines = {
        page_id: re.findall("(?s)<h1>(.*?)</h1>", source) for page_id, source in pages
    }
    expected = [
        (page_id, i, _normalize_whitespace(ParsedPage(markup).text))
        for page_id, matches in headlines.items()
        for i, markup in enumerate(matches)
    ]
    assert_same_rows(run(texts.page_headlines), expected)
