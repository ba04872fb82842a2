-- Moves between score bands from each bureau report to the facility's next.
WITH banded AS (
    SELECT facility_id, score_date,
        len([edge FOR edge IN [0.01, 0.02, 0.05, 0.1, 0.2, 0.5] IF risk_score >= edge])::INTEGER AS band
    FROM usable_scores
)
SELECT earlier.band AS from_band, later.band AS to_band, count(*) AS moves,
    avg(later.score_date - earlier.score_date) AS avg_days,
    moves / sum(moves) OVER (PARTITION BY from_band) AS migration_rate
FROM banded later
ASOF JOIN banded earlier ON later.facility_id = earlier.facility_id AND later.score_date > earlier.score_date
GROUP BY from_band, to_band
