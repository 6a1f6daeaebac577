SELECT
    server_name,
    upper(concat(
        machine_name,
        '.' || nullif(domain_name, ''),
        '\' || nullif(upper(instance_name), 'MSSQLSERVER'),
        ',' || nullif(split_part(tcp_port, ',', 1), '')
    )) AS connection_name,
    upper(replace(server_name, '\', '.CORP.EXAMPLE\'))
        || if(contains(server_name, '\'), ',1433', '.CORP.EXAMPLE,1433') AS canonical_name,
    connection_name = canonical_name AS agrees
FROM server_instances
