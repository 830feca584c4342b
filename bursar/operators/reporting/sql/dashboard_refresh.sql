SELECT section, label, figure::DECIMAL(20,2) AS figure, pct
FROM (
    SELECT 'status' AS section, status AS label, due_count AS figure, pct
    FROM {{due_status_distribution}}
    UNION ALL
    SELECT 'program', program, student_count, NULL FROM {{program_headcount}}
    UNION ALL
    SELECT 'totals',
           unnest(['students', 'expected', 'collected', 'outstanding', 'fines', 'collection_rate',
                   'awarded']),
           unnest([total_students, total_expected, total_collected, total_outstanding, total_fines,
                   collection_rate_pct, total_awarded]),
           NULL
    FROM {{kpi_cards}}
)
