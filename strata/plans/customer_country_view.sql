-- Stamped contact rows of the country Renjo.
SELECT contactfirstname, contactlastname, customername, phone, addressline1, addressline2, city,
       state, postalcode, country, territory, TIMESTAMP '2026-01-01 00:00:00' AS insert_dts
FROM contact_files WHERE country = 'Renjo'
