"""Jobs: each takes a session and the folder holding the project tables.

A job reads the tables it needs with declared schemas, runs operators from
``tickmart.operators`` and, where the job publishes or lands data, writes
under the cluster's shared folder before returning its result DataFrame.
"""
