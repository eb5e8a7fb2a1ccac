-- uses: absence_flags
SELECT * FROM absence_flags
