WITH {{latest_periods}}, {{gameweek_table}},
{{team_summary_fragment}}
SELECT * FROM team_summary
