"""Reports and refresh jobs."""
