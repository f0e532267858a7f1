"""Jobs: each public function takes a Spark session and a data folder and returns a DataFrame.

``staging`` and ``ingest`` cover landed data, ``warehouse`` the star-schema
load, ``features`` the hourly feature series, ``reports`` monitoring and
integrity checks, and ``model`` training and scoring. Jobs that write
append under a fresh folder inside the session's checkpoint folder.
"""
