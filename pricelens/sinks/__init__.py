"""Writers: the staged table, the scorecard CSV and the site's JSON exports."""
