"""Table builders for the staging, silver and gold layers, and the refresh jobs."""
