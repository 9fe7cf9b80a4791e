"""Jobs that read a deployment folder and compose operators into reports and loads."""
