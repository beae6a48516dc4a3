-- Each converted archived atom with its line in the PQR file.
-- uses: assign_radii
SELECT *,
    list_transform([x, y, z, charge, radius],
        lambda number: if(isfinite(number), number, 'nan'::DOUBLE)) AS numbers,
    printf('ATOM  %5s %-4s %-3s %1s %5s %8.3f%8.3f%8.3f %7.4f %6.4f',
        coalesce(atom_id::VARCHAR, 'nan'), atom_name, residue_name, chain_id, residue_number,
        numbers[1], numbers[2], numbers[3], numbers[4], numbers[5]) AS line
FROM assign_radii
