"""Refresh jobs (land, clean, aggregate) and a command line to run them as a submitted application."""
