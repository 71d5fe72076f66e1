-- Middle vertex of each ring as stored: index round-half-even(n / 2), 0-based.
SELECT zone,
       CASE WHEN len(ring) > 0 THEN CAST(round_even(len(ring) / 2, 0) AS INTEGER) END AS idx,
       CASE WHEN len(ring) > 0 THEN ring[CAST(round_even(len(ring) / 2, 0) AS INTEGER) + 1].lat END AS lat,
       CASE WHEN len(ring) > 0 THEN ring[CAST(round_even(len(ring) / 2, 0) AS INTEGER) + 1].lon END AS lon
FROM zones
