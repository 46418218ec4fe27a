"""DuckDB equivalents of the sequence analysis jobs that can be expressed in SQL."""

from millwright.operators.sequences import GENETIC_CODE
from millwright.plans.inputs_sql import file_lines_sql

FASTA_RECORDS = rf"""(
    SELECT file_id, seq_no, first(line[2:] ORDER BY line_no) AS title,
           upper(regexp_replace(string_agg(if(line LIKE '>%', '', line), '' ORDER BY line_no), '\s', '', 'g')) AS s
    FROM (
        SELECT *, (sum((line LIKE '>%')::INT) OVER (PARTITION BY file_id ORDER BY line_no))::INT AS seq_no
        FROM {file_lines_sql("genomes")}
    ) WHERE seq_no > 0 GROUP BY ALL
)"""

SEQUENCE_COMPOSITION = f"""
SELECT file_id, seq_no, split_part(title, ' ', 1) AS seq_id,
       nullif(trim(title[length(seq_id) + 1:]), '') AS description,
       length(s)::INT AS seq_length, len(regexp_extract_all(s, 'A'))::INT AS a_qty,
       len(regexp_extract_all(s, 'C'))::INT AS c_qty,
       len(regexp_extract_all(s, 'G'))::INT AS g_qty, len(regexp_extract_all(s, 'T'))::INT AS t_qty,
       len(regexp_extract_all(s, '[^ACGT]'))::INT AS other_qty,
       100 * (g_qty + c_qty) / nullif(seq_length, 0) AS gc_percent,
       len(regexp_extract_all(s, 'GGT'))::INT AS motif_qty, (strpos(s, 'GGT') - 1)::INT AS motif_first
FROM {FASTA_RECORDS}
"""

SEQUENCE_PEPTIDES = f"""
WITH strands AS (
    SELECT file_id, seq_no, unnest(['forward', 'reverse']) AS strand,
           unnest([s, reverse(translate(s, 'ACGT', 'TGCA'))]) AS bases
    FROM {FASTA_RECORDS}
),
proteins AS (
    SELECT *, string_split(array_to_string([
        if(regexp_matches(c, '[^ACGT]'), 'X',
           '{GENETIC_CODE}'[16 * strpos('TCAG', c[1]) + 4 * strpos('TCAG', c[2]) + strpos('TCAG', c[3]) - 20])
        FOR c IN regexp_extract_all(bases, '...')
    ], ''), '*') AS pieces
    FROM strands
)
SELECT file_id, seq_no, strand,
       (row_number() OVER (PARTITION BY file_id, seq_no, strand ORDER BY length(peptide) DESC, i))::INT AS length_rank,
       peptide, length(peptide)::INT AS peptide_length
FROM (SELECT file_id, seq_no, strand, unnest(pieces) AS peptide, generate_subscripts(pieces, 1) AS i FROM proteins)
WHERE length(peptide) > 20
"""

SEQUENCE_KMER_MATCHES = f"""
WITH kmers AS (SELECT file_id, seq_no, unnest([s[i:i + 9] FOR i IN range(1, length(s) - 8)]) AS kmer
    FROM {FASTA_RECORDS})
SELECT file_id, a.seq_no AS seq_no_a, b.seq_no AS seq_no_b, count(*) AS matches
FROM kmers a JOIN kmers b USING (file_id, kmer) WHERE a.seq_no < b.seq_no GROUP BY ALL
"""
