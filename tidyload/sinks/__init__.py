"""Writers: CSV snapshots, stored-table refresh and merge, JDBC load."""
