SELECT report_name, row_count, total::DECIMAL(20,2) AS control_total
FROM (
    SELECT 'financial_kpis', count(*), sum(total_fees_expected) FROM {{financial_kpis}}
    UNION ALL
    SELECT 'department_ranking', count(*), sum(total_collected) FROM {{department_ranking}}
    UNION ALL
    SELECT 'top_outstanding', count(*), sum(outstanding_balance) FROM {{top_outstanding}}
    UNION ALL
    SELECT 'merit_candidates', count(*), sum(gpa) FROM {{merit_candidates}}
    UNION ALL
    SELECT 'monthly_method_trend', count(*), sum(total_collected) FROM {{monthly_method_trend}}
    UNION ALL
    SELECT 'scholarship_ranking', count(*), sum(total_awarded) FROM {{scholarship_ranking}}
    UNION ALL
    SELECT 'awardees_with_balance', count(*), sum(still_outstanding) FROM {{awardees_with_balance}}
    UNION ALL
    SELECT 'semester_collection', count(*), sum(expected) FROM {{semester_collection}}
    UNION ALL
    SELECT 'payment_method_breakdown', count(*), sum(total_amount) FROM {{payment_method_breakdown}}
    UNION ALL
    SELECT 'gpa_bracket_coverage', count(*), sum(total_students)::BIGINT FROM {{gpa_bracket_coverage}}
    UNION ALL
    SELECT 'daily_running_total', count(*), sum(daily_total) FROM {{daily_running_total}}
    UNION ALL
    SELECT 'gpa_ranking', count(*), sum(overall_rank)::BIGINT FROM {{gpa_ranking}}
    UNION ALL
    SELECT 'overdue_report', count(*), sum(amount_due) FROM {{overdue_report}}
    UNION ALL
    SELECT 'program_net_revenue', count(*), sum(net_revenue) FROM {{program_net_revenue}}
    UNION ALL
    SELECT 'student_balance_report', count(*), sum(outstanding_balance) FROM {{student_balance_report}}
) controls(report_name, row_count, total)
